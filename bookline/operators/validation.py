"""Feed validation: split rows into valid events and rejected rows with one reason each.

Copies are rows equal in instrument and the sixteen feed columns, null equal to
null; redelivered rows are copies. Every copy gets the verdict of its group.
The checks run once per copy group, after a map-side combined `groupBy` that
collapses the copies, so a group holding a large share of the feed costs no
more than one row downstream.

Reasons, first match wins:

``malformed``      the reader set `bad_record` on a copy of the row
``no_seq``         `seq_num` is null or negative
``no_instrument``  `instrument` is null
``no_action``      all four action sides are null
``bad_side``       a side is set but is not exactly ``BUY`` or ``SELL``
``no_order_id``    a set side has a null order id
``bad_value``      an add or update has a null, NaN or infinite price or quantity
``conflict``       another row passing the checks above has the same instrument and
                   `seq_num` but is not a copy of this one
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookline.functions import is_finite
from bookline.operators.sequence import SEQ_BITS, order_bucket
from bookline.schemas import ACTIONS, COPY_KEY, FEED_COLUMNS, SIDES

REASONS = [
    "malformed",
    "no_seq",
    "no_instrument",
    "no_action",
    "bad_side",
    "no_order_id",
    "bad_value",
    "conflict",
]


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols)


def row_reason(malformed: Column) -> Column:
    """The first reason a copy group fails the per-row checks, else null (conflicts not included)."""
    side = {a: F.col(f"{a}_side") for a in ACTIONS}
    oid = {a: F.col(f"{a}_order_id") for a in ACTIONS}
    no_action = _all([side[a].isNull() for a in ACTIONS])
    bad_side = _any([side[a].isNotNull() & ~side[a].isin(*SIDES) for a in ACTIONS])
    no_order_id = _any([side[a].isNotNull() & oid[a].isNull() for a in ACTIONS])
    bad_value = _any(
        [
            side[a].isNotNull() & ~(is_finite(F.col(f"{a}_price")) & is_finite(F.col(f"{a}_qty")))
            for a in ("add", "update")
        ]
    )
    seq = F.col("seq_num")
    return (
        F.when(malformed, F.lit("malformed"))
        .when(seq.isNull() | (seq < 0), F.lit("no_seq"))
        .when(F.col("instrument").isNull(), F.lit("no_instrument"))
        .when(no_action, F.lit("no_action"))
        .when(bad_side, F.lit("bad_side"))
        .when(no_order_id, F.lit("no_order_id"))
        .when(bad_value, F.lit("bad_value"))
    )


def copy_groups(feed: DataFrame) -> DataFrame:
    """One row per copy group with its verdict.

    Columns: the copy key, `copies` (input rows in the group), `recv_ts` (the earliest),
    `reason` (null for a valid event). Input needs the copy key, `bad_record` and `recv_ts`.
    """
    pre = feed.groupBy(*COPY_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("recv_ts").alias("recv_ts"),
        F.max(F.col("bad_record").isNotNull()).alias("_malformed"),
    )
    pre = pre.withColumn("_pre", row_reason(F.col("_malformed")))
    # Distinct groups that pass the row checks and share (instrument, seq_num) conflict. The others get
    # keys of their own in the window: thousands may share an instrument and have no seq_num.
    passes = F.col("_pre").isNull()
    alone = F.when(~passes, F.xxhash64(*COPY_KEY))
    rivals = F.count("*").over(Window.partitionBy("instrument", "seq_num", alone))
    return pre.select(
        *COPY_KEY,
        "copies",
        "recv_ts",
        F.when(~passes, F.col("_pre")).when(rivals > 1, F.lit("conflict")).alias("reason"),
    )


def clean_events(feed: DataFrame) -> DataFrame:
    """The valid feed: one typed row per distinct valid event.

    Holds instrument and the sixteen feed columns unchanged, except that
    `trade_order_id` becomes a whole number; `recv_ts` is the earliest arrival and
    `copies` the number of input rows collapsed into the row. (instrument, seq_num)
    identifies a row.

    Rows that fail a check of their own are dropped first. The others are dealt once, by stretches of
    seq_num within their instrument: that brings copies and conflicting rows together, and serves the
    numbering of events later on. The maximum of a text makes Spark group by sorting, and that one sort,
    with `seq_num` ahead of the other columns, serves the conflicts and the numbering as well.
    """
    passing = feed.where("instrument IS NOT NULL AND seq_num >= 0").where(row_reason(F.lit(False)).isNull())
    stretch = order_bucket("seq_num", SEQ_BITS)
    dealt = passing.repartition("instrument", stretch).withColumn("_stretch", stretch)
    groups = dealt.groupBy("instrument", "_stretch", *FEED_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("recv_ts").alias("recv_ts"), F.max("bad_record").alias("bad_record")
    )
    groups = groups.where("bad_record IS NULL")
    rivals = F.count("*").over(Window.partitionBy("instrument", "_stretch", "seq_num"))
    return events_from_groups(groups.withColumn("reason", F.when(rivals > 1, F.lit("conflict"))))


def events_from_groups(groups: DataFrame) -> DataFrame:
    """Valid events from the copy groups of `copy_groups`."""
    cols = [
        F.col(c).try_cast("bigint").alias(c) if c == "trade_order_id" else F.col(c)
        for c in FEED_COLUMNS
    ]
    return groups.filter(F.col("reason").isNull()).select(
        "instrument", *cols, "recv_ts", F.col("copies").cast("bigint").alias("copies")
    )


def quarantine(feed: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Every rejected input row, copies included, with all input columns plus `reason`.

    Kept rows (those of `clean_events`, times their copies) and these rows partition
    the input. Only rejected groups are joined back to the input, on the null-safe copy key.
    """
    groups = groups if groups is not None else copy_groups(feed)
    rejected = groups.filter(F.col("reason").isNotNull()).select(
        *[F.col(c).alias(f"_g_{c}") for c in COPY_KEY], "reason"
    )
    cond = [feed[c].eqNullSafe(rejected[f"_g_{c}"]) for c in COPY_KEY]
    return feed.join(rejected, cond, "inner").select(*feed.columns, "reason")



# Reference SQL (DuckDB) for the copy-group verdicts over the table `l3_events`:
# one row per copy group with copies, earliest recv_ts and reason (null when valid).
COPY_VERDICTS_SQL = """
WITH grp AS (
  SELECT instrument, seq_num, add_order_id, add_side, add_price, add_qty,
         update_order_id, update_side, update_price, update_qty,
         delete_order_id, delete_side, trade_order_id, trade_side, trade_price, trade_qty, time,
         count(*) AS copies, min(recv_ts) AS recv_ts, bool_or(bad_record IS NOT NULL) AS malformed
  FROM l3_events
  GROUP BY ALL
), pre AS (
  SELECT *, CASE
    WHEN malformed THEN 'malformed'
    WHEN seq_num IS NULL OR seq_num < 0 THEN 'no_seq'
    WHEN instrument IS NULL THEN 'no_instrument'
    WHEN add_side IS NULL AND update_side IS NULL AND delete_side IS NULL AND trade_side IS NULL THEN 'no_action'
    WHEN (add_side IS NOT NULL AND add_side NOT IN ('BUY', 'SELL'))
      OR (update_side IS NOT NULL AND update_side NOT IN ('BUY', 'SELL'))
      OR (delete_side IS NOT NULL AND delete_side NOT IN ('BUY', 'SELL'))
      OR (trade_side IS NOT NULL AND trade_side NOT IN ('BUY', 'SELL')) THEN 'bad_side'
    WHEN (add_side IS NOT NULL AND add_order_id IS NULL)
      OR (update_side IS NOT NULL AND update_order_id IS NULL)
      OR (delete_side IS NOT NULL AND delete_order_id IS NULL)
      OR (trade_side IS NOT NULL AND trade_order_id IS NULL) THEN 'no_order_id'
    WHEN (add_side IS NOT NULL AND (add_price IS NULL OR isnan(add_price) OR isinf(add_price)
                                    OR add_qty IS NULL OR isnan(add_qty) OR isinf(add_qty)))
      OR (update_side IS NOT NULL AND (update_price IS NULL OR isnan(update_price) OR isinf(update_price)
                                       OR update_qty IS NULL OR isnan(update_qty) OR isinf(update_qty)))
      THEN 'bad_value'
  END AS pre_reason
  FROM grp
)
SELECT * EXCLUDE (malformed, pre_reason),
       CASE WHEN pre_reason IS NOT NULL THEN pre_reason
            WHEN count(*) FILTER (WHERE pre_reason IS NULL) OVER (PARTITION BY instrument, seq_num) > 1
            THEN 'conflict' END AS reason
FROM pre
"""

# Reference SQL (DuckDB) for the clean event table.
CLEAN_EVENTS_SQL = f"""
SELECT instrument, seq_num, add_order_id, add_side, add_price, add_qty,
       update_order_id, update_side, update_price, update_qty, delete_order_id, delete_side,
       TRY_CAST(trunc(trade_order_id) AS BIGINT) AS trade_order_id, trade_side, trade_price, trade_qty,
       time, recv_ts, copies
FROM ({COPY_VERDICTS_SQL}) v
WHERE reason IS NULL
"""

# Reference SQL (DuckDB) for the quarantine: every rejected input row with its reason.
QUARANTINE_SQL = f"""
SELECT e.*, v.reason
FROM l3_events e
JOIN ({COPY_VERDICTS_SQL}) v
  ON e.instrument IS NOT DISTINCT FROM v.instrument AND e.seq_num IS NOT DISTINCT FROM v.seq_num
 AND e.add_order_id IS NOT DISTINCT FROM v.add_order_id AND e.add_side IS NOT DISTINCT FROM v.add_side
 AND e.add_price IS NOT DISTINCT FROM v.add_price AND e.add_qty IS NOT DISTINCT FROM v.add_qty
 AND e.update_order_id IS NOT DISTINCT FROM v.update_order_id AND e.update_side IS NOT DISTINCT FROM v.update_side
 AND e.update_price IS NOT DISTINCT FROM v.update_price AND e.update_qty IS NOT DISTINCT FROM v.update_qty
 AND e.delete_order_id IS NOT DISTINCT FROM v.delete_order_id AND e.delete_side IS NOT DISTINCT FROM v.delete_side
 AND e.trade_order_id IS NOT DISTINCT FROM v.trade_order_id AND e.trade_side IS NOT DISTINCT FROM v.trade_side
 AND e.trade_price IS NOT DISTINCT FROM v.trade_price AND e.trade_qty IS NOT DISTINCT FROM v.trade_qty
 AND e.time IS NOT DISTINCT FROM v.time
WHERE v.reason IS NOT NULL
"""
