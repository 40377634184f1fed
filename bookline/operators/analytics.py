"""Reports over the feed and the quote history.

All are grouped aggregations with map-side partial aggregation, or ordered
per-key scans through the bucketed helpers of `bookline.operators.sequence`;
none sorts an instrument on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookline.functions import epoch_seconds, event_time, is_finite, minute_of, off_grid
from bookline.functions.columns import event_time_sql
from bookline.operators.actions import routed_actions_sql
from bookline.operators.quotes import L1_QUOTES_SQL
from bookline.operators.sequence import DEFAULT_BITS, SEQ_BITS, neighbor, row_index, running
from bookline.operators.validation import CLEAN_EVENTS_SQL, COPY_VERDICTS_SQL
from bookline.schemas import FEED_COLUMNS, QUOTE_COLUMNS


def _spread():
    return F.col("ask_price") - F.col("bid_price")


def l1_spread_stats(quotes: DataFrame) -> DataFrame:
    """Per instrument: quote count, least, greatest and mean spread, crossed and locked counts."""
    s = _spread()
    return quotes.groupBy("instrument").agg(
        F.count(F.lit(1)).cast("bigint").alias("quotes"),
        F.min(s).alias("min_spread"),
        F.max(s).alias("max_spread"),
        F.avg(s).alias("avg_spread"),
        F.count(F.when(s < 0, 1)).cast("bigint").alias("crossed"),
        F.count(F.when(s == 0, 1)).cast("bigint").alias("locked"),
    )


def _timed(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("_ts", event_time(F.col("time"))).filter(F.col("_ts").isNotNull())


def l1_time_weighted_spread(quotes: DataFrame, bits: int = SEQ_BITS) -> DataFrame:
    """Per instrument: spread weighted by how long each quote stood until the next quote.

    The last quote weighs 0 and negative durations count as 0; the mean is null when
    the total standing time is 0.
    """
    timed = _timed(quotes).withColumn("_t", epoch_seconds(F.col("_ts")))
    nxt = neighbor(timed, ["instrument"], "seq_num", ["_t"], direction="next", prefix="next", bits=bits)
    dur = F.greatest(F.coalesce(F.col("next_t") - F.col("_t"), F.lit(0.0)), F.lit(0.0))
    weighted = nxt.select("instrument", dur.alias("_d"), (_spread() * dur).alias("_sd"))
    agg = weighted.groupBy("instrument").agg(
        F.count(F.lit(1)).cast("bigint").alias("quotes"),
        F.sum("_d").alias("seconds"),
        F.sum("_sd").alias("_wsum"),
    )
    return agg.select(
        "instrument",
        "quotes",
        "seconds",
        F.when(F.col("seconds") > 0, F.col("_wsum") / F.col("seconds")).alias("tw_spread"),
    )


def l1_mid_bars_minute(quotes: DataFrame) -> DataFrame:
    """One-minute bars of the mid price per instrument: open, high, low, close and count."""
    mid = (F.col("bid_price") + F.col("ask_price")) / 2
    timed = _timed(quotes).select("instrument", "seq_num", minute_of(F.col("_ts")).alias("minute"), mid.alias("mid"))
    return timed.groupBy("instrument", "minute").agg(
        F.min_by("mid", "seq_num").alias("open"),
        F.max("mid").alias("high"),
        F.min("mid").alias("low"),
        F.max_by("mid", "seq_num").alias("close"),
        F.count(F.lit(1)).cast("bigint").alias("quotes"),
    )


def l3_event_counts_per_minute(actions: DataFrame) -> DataFrame:
    """Actions per instrument, event-time minute and action type."""
    timed = actions.withColumn("_ts", event_time(F.col("time"))).filter(F.col("_ts").isNotNull())
    return timed.groupBy("instrument", minute_of(F.col("_ts")).alias("minute"), "action").agg(
        F.count(F.lit(1)).cast("bigint").alias("actions")
    )


def trade_summary_per_minute(actions: DataFrame) -> DataFrame:
    """Per instrument and minute: trades, volume, VWAP, least and greatest price.

    Only trades with a parseable time, a finite price and a finite positive quantity count.
    """
    trades = actions.filter(
        (F.col("action") == "trade") & is_finite(F.col("price")) & is_finite(F.col("qty")) & (F.col("qty") > 0)
    ).withColumn("_ts", event_time(F.col("time"))).filter(F.col("_ts").isNotNull())
    agg = trades.groupBy("instrument", minute_of(F.col("_ts")).alias("minute")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        F.sum("qty").alias("volume"),
        F.sum(F.col("price") * F.col("qty")).alias("_pq"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return agg.select(
        "instrument", "minute", "trades", "volume", (F.col("_pq") / F.col("volume")).alias("vwap"),
        "min_price", "max_price",
    )


def l1_quote_at_trade(actions: DataFrame, quotes: DataFrame, bits: int = SEQ_BITS) -> DataFrame:
    """As-of join: each trade with the instrument's latest quote strictly before its seq_num.

    Trades and quotes are merged into one per-instrument sequence, trades first at equal
    seq_num; a running maximum of quote seq_num gives each trade its prevailing quote,
    which an equi-join then fetches.
    """
    trades = actions.filter(F.col("action") == "trade").select(
        "instrument", "seq_num", F.col("side").alias("trade_side"), F.col("price").alias("trade_price"),
        F.col("qty").alias("trade_qty"), (F.col("seq_num") * 2).alias("_o"),
        F.lit(None).cast("bigint").alias("_qs"),
    )
    qs = quotes.select(
        "instrument", "seq_num", F.lit(None).cast("string").alias("trade_side"),
        F.lit(None).cast("double").alias("trade_price"), F.lit(None).cast("double").alias("trade_qty"),
        (F.col("seq_num") * 2 + 1).alias("_o"), F.col("seq_num").alias("_qs"),
    )
    merged = running(trades.unionByName(qs), ["instrument"], "_o", ["_qs"], "max", prefix="last", bits=bits + 1)
    found = merged.filter(F.col("_o") % 2 == 0).select(
        "instrument", "seq_num", "trade_side", "trade_price", "trade_qty", F.col("last_qs").alias("quote_seq_num")
    )
    prevailing = quotes.select(
        "instrument", F.col("seq_num").alias("quote_seq_num"), "bid_price", "ask_price"
    )
    return found.join(prevailing, ["instrument", "quote_seq_num"], "left").select(
        "instrument", "seq_num", "trade_side", "trade_price", "trade_qty", "quote_seq_num", "bid_price", "ask_price"
    )


def crossed_book_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes whose bid is above the ask ('crossed') or equal to it ('locked')."""
    state = F.when(F.col("bid_price") > F.col("ask_price"), "crossed").when(
        F.col("bid_price") == F.col("ask_price"), "locked"
    )
    return quotes.select(*QUOTE_COLUMNS, state.alias("state")).filter(F.col("state").isNotNull())


def l1_quote_changes(quotes: DataFrame, bits: int = SEQ_BITS) -> DataFrame:
    """Quotes that differ in value from the instrument's previous quote (or are its first)."""
    vals = ["bid_price", "ask_price", "bid_size", "ask_size"]
    prev = neighbor(quotes, ["instrument"], "seq_num", vals, direction="prev", prefix="p_", bits=bits)
    differs = F.col("p_seq_num").isNull()
    for v in vals:
        differs = differs | ~F.col(v).eqNullSafe(F.col(f"p_{v}"))
    return prev.filter(differs).select(*QUOTE_COLUMNS)


def instrument_activity_top(events: DataFrame, quotes: DataFrame, n: int = 10) -> DataFrame:
    """The n instruments with the most valid events (ties by instrument), with their quote counts."""
    ev = events.groupBy("instrument").agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    qc = quotes.groupBy("instrument").agg(F.count(F.lit(1)).cast("bigint").alias("quotes"))
    top = ev.orderBy(F.col("events").desc(), F.col("instrument").asc()).limit(n)
    joined = top.join(qc, "instrument", "left").select(
        "instrument", "events", F.coalesce(F.col("quotes"), F.lit(0)).cast("bigint").alias("quotes")
    )
    w = Window.orderBy(F.col("events").desc(), F.col("instrument").asc())
    return joined.select(F.row_number().over(w).cast("int").alias("rank"), "instrument", "events", "quotes")


def l1_spread_quantiles_approx(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of the spread per instrument.

    `percentile_approx` returns values that occur in the data, with rank error at most
    n / accuracy, from a mergeable sketch built map-side.
    """
    agg = quotes.groupBy("instrument").agg(
        F.count(F.lit(1)).cast("bigint").alias("quotes"),
        F.percentile_approx(_spread(), [0.5, 0.95], accuracy).alias("_p"),
    )
    return agg.select("instrument", "quotes", F.col("_p")[0].alias("p50_spread"), F.col("_p")[1].alias("p95_spread"))


def orders_distinct_approx(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct order ids per (instrument, side) among adds and updates (HyperLogLog++)."""
    entries = actions.filter(F.col("action").isin("add", "update"))
    return entries.groupBy("instrument", "side").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_est")
    )


def l3_integrity_report(
    feed: DataFrame, groups: DataFrame, reports: DataFrame
) -> DataFrame:
    """Per instrument value (null is its own group): input rows, rejected rows, copies removed,
    deletes that removed nothing, updates that found nothing, adds that replaced an order."""
    g = groups.groupBy("instrument").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("copies")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("reason").isNull(), F.col("copies") - 1).otherwise(0)).alias("copies_removed"),
    )
    r = reports.groupBy("instrument").agg(
        F.count(F.when((F.col("action") == "delete") & ~F.col("found"), 1)).alias("unknown_deletes"),
        F.count(F.when((F.col("action") == "update") & ~F.col("found"), 1)).alias("unknown_updates"),
        F.count(F.when((F.col("action") == "add") & F.col("found"), 1)).alias("replaced_adds"),
    )
    out = g.join(r, g["instrument"].eqNullSafe(r["instrument"]), "left").select(
        g["instrument"],
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "rejected", "copies_removed")],
        *[F.coalesce(r[c], F.lit(0)).cast("bigint").alias(c) for c in ("unknown_deletes", "unknown_updates", "replaced_adds")],
    )
    return out


def l3_reference_check(events: DataFrame, instruments: DataFrame) -> DataFrame:
    """Event instrument codes missing from the reference data ('unknown') or not active (their status)."""
    counts = events.groupBy("instrument").agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    ref = instruments.select("instrument", "status")
    joined = counts.join(ref, "instrument", "left")
    issue = F.when(F.col("status").isNull(), F.lit("unknown")).when(F.col("status") != "active", F.col("status"))
    return joined.select("instrument", issue.alias("issue"), "events").filter(F.col("issue").isNotNull())


def l3_off_tick_prices(actions: DataFrame, instruments: DataFrame) -> DataFrame:
    """Adds and updates off their instrument's tick grid (price) or lot grid (qty, or qty <= 0)."""
    entries = actions.filter(F.col("action").isin("add", "update"))
    ref = instruments.select("instrument", "tick_size", "lot_size")
    j = entries.join(ref, "instrument")
    bad_price = off_grid(F.col("price"), F.col("tick_size"))
    bad_qty = off_grid(F.col("qty"), F.col("lot_size")) | (F.col("qty") <= 0)
    issue = F.when(bad_price & bad_qty, "both").when(bad_price, "price").when(bad_qty, "qty")
    return j.select(
        "instrument", "seq_num", "action", "price", "qty", "tick_size", "lot_size", issue.alias("issue")
    ).filter(F.col("issue").isNotNull())


def l3_shard_lag_report(feed: DataFrame) -> DataFrame:
    """Per shard and arrival minute: rows with a parseable time, mean and greatest delay in seconds."""
    timed = feed.select("shard", "recv_ts", event_time(F.col("time")).alias("_ts")).filter(F.col("_ts").isNotNull())
    delay_us = F.unix_micros(F.col("recv_ts")) - F.unix_micros(F.col("_ts"))
    agg = timed.groupBy("shard", minute_of(F.col("recv_ts")).alias("minute")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(delay_us).alias("_avg_us"),
        F.max(delay_us).alias("_max_us"),
    )
    return agg.select(
        "shard", "minute", "rows",
        (F.col("_avg_us") / F.lit(1_000_000.0)).alias("avg_delay_s"),
        (F.col("_max_us") / F.lit(1_000_000.0)).alias("max_delay_s"),
    )


def l3_sequence_sort(events: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Each valid event with its 1-based position in (seq_num, instrument) order.

    Positions come from the bucketed `row_index`, so the ordering is global but no task
    sorts more than one bucket of sequence numbers.
    """
    idx = row_index(events.select("instrument", "seq_num"), [], "seq_num", index="_i", count="_n", bits=bits,
                    then=["instrument"])
    return idx.select("instrument", "seq_num", (F.col("_i") + 1).cast("bigint").alias("position"))


def l3_sample(events: DataFrame, n: int = 20) -> DataFrame:
    """The n valid events first in (seq_num, instrument) order, with the feed columns.

    Planned as a distributed top-n (each task keeps n rows), independent of file order.
    """
    cols = ["seq_num", "instrument"] + FEED_COLUMNS[1:]
    return events.orderBy("seq_num", "instrument").limit(n).select(*cols)


def l3_project(feed: DataFrame) -> DataFrame:
    """The feed columns of every input row; the reader's extra columns are dropped."""
    return feed.select("seq_num", "instrument", *FEED_COLUMNS[1:])


# Reference SQL (DuckDB) over `l3_events` and `instruments`.
_E = CLEAN_EVENTS_SQL
_A = routed_actions_sql(CLEAN_EVENTS_SQL)
_Q = L1_QUOTES_SQL
_TS = event_time_sql("time")

L3_PROJECT_SQL = (
    "SELECT seq_num, instrument, add_order_id, add_side, add_price, add_qty, update_order_id, update_side, "
    "update_price, update_qty, delete_order_id, delete_side, trade_order_id, trade_side, trade_price, trade_qty, "
    "time FROM l3_events"
)

L3_ROUTE_EVENTS_SQL = f"SELECT instrument, seq_num, time, action, side, order_id, price, qty FROM ({_A}) a"

BOOK_ENTRIES_SQL = (
    f"SELECT instrument, side, time, price, qty AS size, order_id, seq_num FROM ({_A}) a "
    "WHERE action IN ('add', 'update')"
)

L1_SPREAD_STATS_SQL = f"""
SELECT instrument, count(*) AS quotes, min(ask_price - bid_price) AS min_spread,
       max(ask_price - bid_price) AS max_spread, avg(ask_price - bid_price) AS avg_spread,
       count(*) FILTER (WHERE ask_price - bid_price < 0) AS crossed,
       count(*) FILTER (WHERE ask_price - bid_price = 0) AS locked
FROM ({_Q}) q GROUP BY instrument
"""

L1_TIME_WEIGHTED_SPREAD_SQL = f"""
WITH t AS (SELECT *, epoch_us({_TS}) / 1e6 AS ts FROM ({_Q}) q WHERE {_TS} IS NOT NULL),
d AS (SELECT instrument, ask_price - bid_price AS spread,
             greatest(coalesce(lead(ts) OVER (PARTITION BY instrument ORDER BY seq_num) - ts, 0), 0) AS dur
      FROM t)
SELECT instrument, count(*) AS quotes, sum(dur) AS seconds,
       CASE WHEN sum(dur) > 0 THEN sum(spread * dur) / sum(dur) END AS tw_spread
FROM d GROUP BY instrument
"""

L1_MID_BARS_MINUTE_SQL = f"""
SELECT instrument, date_trunc('minute', {_TS}) AS minute,
       arg_min((bid_price + ask_price) / 2, seq_num) AS open, max((bid_price + ask_price) / 2) AS high,
       min((bid_price + ask_price) / 2) AS low, arg_max((bid_price + ask_price) / 2, seq_num) AS close,
       count(*) AS quotes
FROM ({_Q}) q WHERE {_TS} IS NOT NULL GROUP BY 1, 2
"""

L3_EVENT_COUNTS_PER_MINUTE_SQL = f"""
SELECT instrument, date_trunc('minute', {_TS}) AS minute, action, count(*) AS actions
FROM ({_A}) a WHERE {_TS} IS NOT NULL GROUP BY 1, 2, 3
"""

TRADE_SUMMARY_PER_MINUTE_SQL = f"""
SELECT instrument, date_trunc('minute', {_TS}) AS minute, count(*) AS trades, sum(qty) AS volume,
       sum(price * qty) / sum(qty) AS vwap, min(price) AS min_price, max(price) AS max_price
FROM ({_A}) a
WHERE action = 'trade' AND {_TS} IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
  AND qty IS NOT NULL AND NOT isnan(qty) AND NOT isinf(qty) AND qty > 0
GROUP BY 1, 2
"""

L1_QUOTE_AT_TRADE_SQL = f"""
WITH t AS (SELECT * FROM ({_A}) a WHERE action = 'trade'),
q AS ({_Q}),
m AS (SELECT t.instrument, t.seq_num, max(q.seq_num) AS quote_seq_num
      FROM t LEFT JOIN q ON q.instrument = t.instrument AND q.seq_num < t.seq_num
      GROUP BY t.instrument, t.seq_num)
SELECT t.instrument, t.seq_num, t.side AS trade_side, t.price AS trade_price, t.qty AS trade_qty,
       m.quote_seq_num, q.bid_price, q.ask_price
FROM t JOIN m ON m.instrument = t.instrument AND m.seq_num = t.seq_num
LEFT JOIN q ON q.instrument = t.instrument AND q.seq_num = m.quote_seq_num
"""

CROSSED_BOOK_QUOTES_SQL = f"""
SELECT *, CASE WHEN bid_price > ask_price THEN 'crossed' ELSE 'locked' END AS state
FROM ({_Q}) q WHERE bid_price >= ask_price
"""

L1_QUOTE_CHANGES_SQL = f"""
SELECT instrument, seq_num, time, bid_price, ask_price, bid_size, ask_size FROM (
  SELECT *, lag(struct_pack(a := bid_price, b := ask_price, c := bid_size, d := ask_size))
            OVER (PARTITION BY instrument ORDER BY seq_num) AS prev
  FROM ({_Q}) q
) x WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(a := bid_price, b := ask_price, c := bid_size, d := ask_size)
"""

INSTRUMENT_ACTIVITY_TOP_SQL = f"""
WITH ev AS (SELECT instrument, count(*) AS events FROM ({_E}) e GROUP BY instrument),
qc AS (SELECT instrument, count(*) AS quotes FROM ({_Q}) q GROUP BY instrument)
SELECT CAST(row_number() OVER (ORDER BY events DESC, instrument) AS INT) AS rank,
       ev.instrument, events, coalesce(quotes, 0) AS quotes
FROM ev LEFT JOIN qc USING (instrument)
ORDER BY events DESC, instrument LIMIT 10
"""

L3_REFERENCE_CHECK_SQL = f"""
SELECT e.instrument, CASE WHEN i.instrument IS NULL THEN 'unknown' ELSE i.status END AS issue, count(*) AS events
FROM ({_E}) e LEFT JOIN instruments i ON i.instrument = e.instrument
WHERE i.instrument IS NULL OR i.status <> 'active'
GROUP BY 1, 2
"""

L3_OFF_TICK_PRICES_SQL = f"""
SELECT * FROM (
  SELECT a.instrument, a.seq_num, a.action, a.price, a.qty, i.tick_size, i.lot_size,
    CASE WHEN abs(a.price / i.tick_size - round(a.price / i.tick_size)) > 1e-6
              AND (abs(a.qty / i.lot_size - round(a.qty / i.lot_size)) > 1e-6 OR a.qty <= 0) THEN 'both'
         WHEN abs(a.price / i.tick_size - round(a.price / i.tick_size)) > 1e-6 THEN 'price'
         WHEN abs(a.qty / i.lot_size - round(a.qty / i.lot_size)) > 1e-6 OR a.qty <= 0 THEN 'qty' END AS issue
  FROM ({_A}) a JOIN instruments i ON i.instrument = a.instrument
  WHERE a.action IN ('add', 'update')
) x WHERE issue IS NOT NULL
"""

L3_SHARD_LAG_REPORT_SQL = f"""
SELECT shard, date_trunc('minute', recv_ts AT TIME ZONE 'UTC') AS minute, count(*) AS rows,
       avg(epoch_us(recv_ts AT TIME ZONE 'UTC') - epoch_us({_TS})) / 1e6 AS avg_delay_s,
       max(epoch_us(recv_ts AT TIME ZONE 'UTC') - epoch_us({_TS})) / 1e6 AS max_delay_s
FROM l3_events WHERE {_TS} IS NOT NULL GROUP BY 1, 2
"""

L3_SEQUENCE_SORT_SQL = f"""
SELECT instrument, seq_num, row_number() OVER (ORDER BY seq_num, instrument) AS position
FROM ({_E}) e
"""

L3_SAMPLE_SQL = f"""
SELECT seq_num, instrument, add_order_id, add_side, add_price, add_qty, update_order_id, update_side,
       update_price, update_qty, delete_order_id, delete_side, trade_order_id, trade_side, trade_price,
       trade_qty, time
FROM ({_E}) e ORDER BY seq_num, instrument LIMIT 20
"""

L3_INTEGRITY_REPORT_SQL = f"""
WITH g AS (
  SELECT instrument, sum(copies) AS rows, sum(CASE WHEN reason IS NOT NULL THEN copies ELSE 0 END) AS rejected,
         sum(CASE WHEN reason IS NULL THEN copies - 1 ELSE 0 END) AS copies_removed
  FROM ({COPY_VERDICTS_SQL}) v GROUP BY instrument
),
p AS (
  SELECT *, lag(action) OVER (PARTITION BY instrument, side, order_id ORDER BY seq_num, sub) AS prev_action
  FROM ({_A}) a WHERE action <> 'trade'
),
r AS (
  SELECT instrument,
    count(*) FILTER (WHERE action = 'delete' AND coalesce(prev_action NOT IN ('add', 'update'), true)) AS unknown_deletes,
    count(*) FILTER (WHERE action = 'update' AND coalesce(prev_action NOT IN ('add', 'update'), true)) AS unknown_updates,
    count(*) FILTER (WHERE action = 'add' AND prev_action IN ('add', 'update')) AS replaced_adds
  FROM p GROUP BY instrument
)
SELECT g.instrument, g.rows, g.rejected, g.copies_removed, coalesce(r.unknown_deletes, 0) AS unknown_deletes,
       coalesce(r.unknown_updates, 0) AS unknown_updates, coalesce(r.replaced_adds, 0) AS replaced_adds
FROM g LEFT JOIN r ON g.instrument IS NOT DISTINCT FROM r.instrument
"""
