"""Arrival-order rules of the feed: lateness against a settling watermark, and redeliveries.

Rows arrive in `recv_ts` order across shards. A row is *late* when its event time
is more than `lateness` before the greatest event time among rows that arrived at
least `settle` earlier; late rows cannot be placed in sequence any more. A
*redelivery* is a copy (equal instrument and feed columns) of a row received at
most `horizon` earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookline.functions import event_time
from bookline.functions.columns import event_time_sql
from bookline.operators.sequence import neighbor, running
from bookline.schemas import COPY_KEY


def late_flags(feed: DataFrame, lateness_seconds: int = 120, settle_seconds: int = 60, bits: int = 20) -> DataFrame:
    """Rows of the feed whose time parses, with `late` set by the rule above.

    Arrivals and one probe per row (at recv_ts - settle) form a single sequence in time
    order, arrivals before probes at equal times; a running maximum of event time over
    it gives each probe its watermark. The running maximum is bucketed by time, so no
    task holds more than one bucket of arrivals.
    """
    settle = int(settle_seconds) * 1_000_000
    late = int(lateness_seconds) * 1_000_000
    timed = feed.withColumn("_ev", F.unix_micros(event_time(F.col("time")))).filter(F.col("_ev").isNotNull())
    recv = F.unix_micros(F.col("recv_ts"))
    arrivals = timed.select(
        (recv * 2).alias("_o"), F.col("_ev").alias("_seen"), F.lit(None).cast("int").alias("shard"),
        F.lit(None).cast("bigint").alias("_ev"), F.lit(False).alias("_probe"),
    )
    probes = timed.select(
        ((recv - F.lit(settle)) * 2 + 1).alias("_o"), F.lit(None).cast("bigint").alias("_seen"), "shard", "_ev",
        F.lit(True).alias("_probe"),
    )
    seq = running(arrivals.unionByName(probes), [], "_o", ["_seen"], "max", prefix="mark", bits=bits)
    return seq.filter("_probe").select(
        "shard",
        F.coalesce(F.col("_ev") < F.col("mark_seen") - F.lit(late), F.lit(False)).alias("late"),
    )


def late_report(feed: DataFrame, lateness_seconds: int = 120, settle_seconds: int = 60) -> DataFrame:
    """Per shard with a parseable-time row: its rows and its late rows (repeats count each time)."""
    flags = late_flags(feed, lateness_seconds, settle_seconds)
    return flags.groupBy("shard").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("late"), 1)).cast("bigint").alias("late_rows"),
    )


def shard_order_report(feed: DataFrame, bits: int = 26) -> DataFrame:
    """Per shard: its rows, those redelivered, and those received out of order.

    A row is redelivered when the shard received a copy of it before, at a strictly smaller
    recv_ts. Any other row is out of order when the shard received a greater seq_num before it.
    Rows without a seq_num are in order. The greatest seq_num so far is a running maximum,
    bucketed by time, so that a busy shard is spread over many tasks.
    """
    recv = F.unix_micros("recv_ts").alias("recv")
    copies = feed.select("shard", *COPY_KEY, recv).groupBy("shard", *COPY_KEY, "recv").agg(F.count("*").alias("n"))
    groups = copies.groupBy("shard", *COPY_KEY).agg(
        F.min("recv").alias("recv"), F.min_by("n", "recv").alias("first"), F.sum("n").alias("rows")
    )
    probes = groups.select("shard", (F.col("recv") * 2).alias("at"), "seq_num", "first", "rows")
    received = feed.groupBy("shard", recv).agg(F.max("seq_num").alias("seen"))
    received = received.select("shard", (F.col("recv") * 2 + 1).alias("at"), "seen")
    merged = running(probes.unionByName(received, allowMissingColumns=True), ["shard"], "at", ["seen"], "max", prefix="last_", bits=bits)
    return merged.where("rows IS NOT NULL").groupBy("shard").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") - F.col("first")).alias("redelivered"),
        F.sum(F.when(F.col("seq_num") < F.col("last_seen"), F.col("first")).otherwise(0)).alias("out_of_order"),
    )


def drop_redeliveries(feed: DataFrame, horizon_minutes: int = 15, bits: int = 36) -> DataFrame:
    """Keep a row unless a copy of it was received at most `horizon_minutes` before it.

    Arrival order is recv_ts, then shard. Rows identical in every column collapse first
    (map-side), since all but the first of them are dropped; each copy group is then
    scanned in arrival order with the bucketed `neighbor` (null keys match), so a group
    holding many copies is not sorted on one task.
    """
    horizon = int(horizon_minutes) * 60 * 1_000_000
    cols = feed.columns
    rows = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    us = F.unix_micros(F.col("recv_ts"))
    keyed = rows.withColumn("_us", us).withColumn(
        "_o", us * F.lit(256) + F.coalesce(F.col("shard"), F.lit(0)).bitwiseAND(F.lit(255))
    )
    prev = neighbor(keyed, COPY_KEY, "_o", ["_us"], direction="prev", prefix="p", bits=bits, null_safe=True)
    keep = F.col("p_us").isNull() | (F.col("_us") - F.col("p_us") > F.lit(horizon))
    return prev.filter(keep).select(*cols)


# Reference SQL (DuckDB) for `shard_order_report` over `l3_events`.
SHARD_ORDER_REPORT_SQL = f"""
WITH r AS (SELECT *, min(recv_ts) OVER (PARTITION BY shard, {", ".join(COPY_KEY)}) AS first FROM l3_events),
m AS (
  SELECT shard, recv_ts, max(max(seq_num)) OVER (
    PARTITION BY shard ORDER BY recv_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM l3_events GROUP BY shard, recv_ts
)
SELECT r.shard, count(*) AS rows, count(*) FILTER (WHERE r.recv_ts > r.first) AS redelivered,
       count(*) FILTER (WHERE r.recv_ts = r.first AND r.seq_num < m.seen) AS out_of_order
FROM r JOIN m ON m.shard = r.shard AND m.recv_ts = r.recv_ts
GROUP BY r.shard
"""

# Reference SQL (DuckDB) for `late_report` over `l3_events`: the watermark of each row is the
# running maximum event time of arrivals up to recv_ts - 60 s, found by an as-of join.
LATE_REPORT_SQL = f"""
WITH t AS (
  SELECT shard, epoch_us(recv_ts AT TIME ZONE 'UTC') AS recv, epoch_us({event_time_sql("time")}) AS ev
  FROM l3_events WHERE {event_time_sql("time")} IS NOT NULL
),
marks AS (SELECT recv, max(max(ev)) OVER (ORDER BY recv) AS seen FROM t GROUP BY recv),
probes AS (SELECT shard, ev, recv - 60000000 AS at FROM t)
SELECT p.shard, count(*) AS rows,
       count(*) FILTER (WHERE m.seen IS NOT NULL AND p.ev < m.seen - 120000000) AS late_rows
FROM probes p ASOF LEFT JOIN marks m ON m.recv <= p.at
GROUP BY p.shard
"""
