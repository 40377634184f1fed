"""Views of the books derived from order versions: snapshots, ranks, levels, counts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookline.functions import event_time
from bookline.operators.actions import routed_actions_sql
from bookline.operators.book import (
    ORDER_KEY,
    SLOTS,
    best_after_events_sql,
    best_around,
    book_actions,
    positioned_events,
    rank_price,
    stage,
    version_entry,
    versions_from_actions,
    versions_sql,
)
from bookline.operators.sequence import DEFAULT_BITS, SEQ_BITS, neighbor, row_index, running
from bookline.operators.stats import nearest_rank
from bookline.operators.validation import CLEAN_EVENTS_SQL

VERSION_COLUMNS = ["instrument", "side", "order_id", "time", "price", "size", "valid_from", "valid_to"]


def book_versions(versions: DataFrame) -> DataFrame:
    """Public layout of the version table, with validity in seq_num terms."""
    return versions.select(*VERSION_COLUMNS)


def snapshot_point(events: DataFrame) -> int | None:
    """The lower median of the distinct valid seq_num values: the default snapshot point."""
    return nearest_rank(events, "seq_num", [0.5])[0]


def book_snapshot(versions: DataFrame, at_seq: int) -> DataFrame:
    """Every version live after all events with seq_num <= at_seq."""
    live = (F.col("valid_from") <= F.lit(at_seq)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at_seq))
    )
    return versions.filter(live).select("instrument", "side", "order_id", "price", "size", "time", "valid_from")


def book_price_rank(snapshot: DataFrame, bits: int = DEFAULT_BITS) -> DataFrame:
    """Rank resting orders from 1 within (instrument, side): bids by falling price, asks by
    rising price, then smaller valid_from, then smaller order_id.

    A deep book is not sorted on one task: orders are counted per price level, levels are
    ranked (a book has far fewer levels than orders), and orders within a level are
    positioned with the bucketed `row_index`.
    """
    snap = snapshot.withColumn("_rk", rank_price(F.col("side"), F.col("price")))
    levels = snap.groupBy("instrument", "side", "_rk").agg(F.count(F.lit(1)).alias("_n"))
    wl = Window.partitionBy("instrument", "side").orderBy("_rk").rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("instrument", "side", "_rk", F.coalesce(F.sum("_n").over(wl), F.lit(0)).alias("_ahead"))
    within = row_index(
        snap, ["instrument", "side", "_rk"], "valid_from", index="_pos", count="_lvl", bits=bits, then=["order_id"]
    )
    return within.join(levels, ["instrument", "side", "_rk"]).select(
        "instrument",
        "side",
        "order_id",
        "price",
        "size",
        "valid_from",
        (F.col("_ahead") + F.col("_pos") + F.lit(1)).cast("bigint").alias("rank"),
    )


def book_best(snapshot: DataFrame) -> DataFrame:
    """The top order of each (instrument, side), by a combinable minimum (no sort, no window)."""
    best = snapshot.groupBy("instrument", "side").agg(
        F.min(
            F.struct(
                rank_price(F.col("side"), F.col("price")).alias("rk"),
                "valid_from",
                "order_id",
                "price",
                "size",
            )
        ).alias("b")
    )
    return best.select("instrument", "side", "b.order_id", "b.price", "b.size", "b.valid_from")


def book_top_n(snapshot: DataFrame, n: int = 5) -> DataFrame:
    """The best n orders of each (instrument, side), with their rank.

    `row_number() <= n` lets Spark keep only the top n per group on the map side
    before the shuffle, so a deep book costs n rows per task.
    """
    w = Window.partitionBy("instrument", "side").orderBy(
        rank_price(F.col("side"), F.col("price")), "valid_from", "order_id"
    )
    ranked = snapshot.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("rank") <= n).select(
        "instrument", "side", "order_id", "price", "size", "valid_from", "rank"
    )


def book_depth_levels(snapshot: DataFrame, depth: int = 10) -> DataFrame:
    """Aggregated price levels: total size and order count per price, best `depth` per side."""
    levels = snapshot.groupBy("instrument", "side", "price").agg(
        F.sum("size").alias("total_size"), F.count(F.lit(1)).alias("orders")
    )
    w = Window.partitionBy("instrument", "side").orderBy(rank_price(F.col("side"), F.col("price")))
    ranked = levels.withColumn("level", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("level") <= depth).select(
        "instrument", "side", "level", "price", "total_size", F.col("orders").cast("bigint")
    )


def book_side_counts(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Number of resting bids and asks of each book after every event. `events` must be positioned.

    Each version counts 1 from its first position and -1 from its end; running sums in position
    order give the counts.
    """
    turns = F.inline(F.array(*[F.struct(F.col(pos).alias("pos"), F.lit(n).alias("n")) for pos, n in (("pos_from", 1), ("pos_to", -1))]))
    turns = versions.select("instrument", "side", turns).where("pos IS NOT NULL")
    rows = events.select("instrument", "pos", "seq_num").unionByName(turns, allowMissingColumns=True)
    changes = rows.groupBy("instrument", "pos").agg(F.max("seq_num").alias("seq_num"), *[
        F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n"))), F.lit(0)).alias(name) for side, name in (("BUY", "bids"), ("SELL", "asks"))
    ])
    counts = running(changes, ["instrument"], "pos", ["bids", "asks"], "sum", prefix="all_")
    return counts.select("instrument", "seq_num", F.col("all_bids").alias("bids"), F.col("all_asks").alias("asks"))


def _sides(which: str) -> list[F.Column]:
    """Order id, price and size of the best bid and ask in `bid_<which>` and `ask_<which>`."""
    return [F.col(f"{side}_{which}.{name}").alias(f"{side}_{name}") for side in ("bid", "ask") for name in ("order_id", "price", "size")]


def book_best_asof(events: DataFrame, actions: DataFrame, versions: DataFrame) -> DataFrame:
    """The best bid and ask standing just before every valid event (after the instrument's
    previous valid event); null values for an empty side. `events` must be positioned."""
    return best_around(events, versions, carry=["seq_num"]).select("instrument", "seq_num", *_sides("before"))


def _previous_book_action(actions: DataFrame, bits: int | None) -> DataFrame:
    """Each non-trade action with the previous non-trade action of the same order."""
    acts = actions.filter(F.col("action") != "trade")
    return neighbor(acts, ORDER_KEY, "ord", ["action", "price", "qty"], direction="prev", prefix="prev_", bits=bits)


def _was_live() -> F.Column:
    return F.coalesce(F.col("prev_action").isin("add", "update"), F.lit(False))


def action_reports(actions: DataFrame, bits: int | None = None) -> DataFrame:
    """Every add, delete and update with what it found: the previous action of the same order
    within the action order, and whether that action left a live version."""
    prev = _previous_book_action(actions, bits)
    return prev.select(
        "instrument",
        "side",
        "order_id",
        "seq_num",
        "action",
        "price",
        F.col("qty").alias("size"),
        _was_live().alias("found"),
        F.when(_was_live(), F.col("prev_price")).alias("old_price"),
        F.when(_was_live(), F.col("prev_qty")).alias("old_size"),
    )


def book_add(reports: DataFrame) -> DataFrame:
    """Adds, with `replaced` true when the same id was still resting and is replaced."""
    return reports.filter(F.col("action") == "add").select(
        "instrument", "side", "order_id", "seq_num", "price", "size", F.col("found").alias("replaced")
    )


def book_delete(reports: DataFrame) -> DataFrame:
    """Deletes, with whether each found a resting order on the side it names, and its values."""
    return reports.filter(F.col("action") == "delete").select(
        "instrument",
        "side",
        "order_id",
        "seq_num",
        F.col("found").alias("removed"),
        F.col("old_price").alias("removed_price"),
        F.col("old_size").alias("removed_size"),
    )


def book_update(reports: DataFrame) -> DataFrame:
    """Updates, with whether the order was resting (else the update inserted it) and its old values."""
    return reports.filter(F.col("action") == "update").select(
        "instrument", "side", "order_id", "seq_num", "price", "size", "found", "old_price", "old_size"
    )


def order_lifetimes(versions: DataFrame) -> DataFrame:
    """One row per order: versions, first start, end of the latest version and whether it is live."""
    agg = versions.groupBy(*ORDER_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_seq"),
        F.max_by(F.struct(F.col("valid_to")), F.col("valid_from")).alias("_last"),
    )
    return agg.select(
        *ORDER_KEY,
        F.col("versions").cast("bigint"),
        "first_seq",
        F.col("_last.valid_to").alias("last_seq"),
        F.col("_last.valid_to").isNull().alias("live_at_end"),
    )


def unmatched_trades(actions: DataFrame, versions: DataFrame, bits: int | None = None) -> DataFrame:
    """Trades naming no order live on their side just before their row.

    Version starts and ends are +1 / -1 marks in each order's action order, placed after
    any trade of the same row; a trade whose running mark total is 0 is unmatched.
    """
    opens = versions.select(*ORDER_KEY, (F.col("pos_from") * SLOTS + 2).alias("ord"), F.lit(1).alias("mark"))
    closes = versions.filter(F.col("pos_to").isNotNull()).select(
        *ORDER_KEY, (F.col("pos_to") * SLOTS + 2).alias("ord"), F.lit(-1).alias("mark")
    )
    trades = actions.filter(F.col("action") == "trade")
    probes = trades.select(
        *ORDER_KEY, (F.col("pos") * SLOTS).alias("ord"), F.lit(0).alias("mark"),
        "seq_num", "price", "qty", F.lit(True).alias("_trade"),
    )
    marks = opens.unionByName(closes).select(
        "*", F.lit(None).cast("bigint").alias("seq_num"), F.lit(None).cast("double").alias("price"),
        F.lit(None).cast("double").alias("qty"), F.lit(False).alias("_trade"),
    )
    totals = running(probes.unionByName(marks), ORDER_KEY, "ord", ["mark"], "sum", prefix="live_", bits=bits)
    return totals.filter(F.col("_trade") & (F.col("live_mark") == 0)).select(
        "instrument", "seq_num", "side", "order_id", "price", "qty"
    )


def _points_at_seq(events: DataFrame, wanted: DataFrame) -> DataFrame:
    """Positioned events at the (instrument, seq_num) pairs of `wanted`."""
    return events.join(wanted.select("instrument", "seq_num").distinct(), ["instrument", "seq_num"])


def events_at_marks(events: DataFrame, every_seconds: int = 300) -> DataFrame:
    """The last event of every instrument at each whole `every_seconds` mark of the session.

    Marks run from the least to the greatest parseable event time. For instrument I and
    mark T, `seq_num` is the greatest of I's events with event time <= T; marks before an
    instrument's first event give no row.
    """
    step = int(every_seconds) * 1_000_000
    timed = events.select("instrument", "seq_num", F.unix_micros(event_time(F.col("time"))).alias("_us")).filter(
        F.col("_us").isNotNull()
    )
    bounds = timed.agg(F.min("_us").alias("lo"), F.max("_us").alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return events.sparkSession.createDataFrame([], "instrument string, mark timestamp, seq_num bigint")
    first_mark = -(-bounds.lo // step) * step
    last_mark = (bounds.hi // step) * step
    # The first mark at or after each event; the latest seq_num per (instrument, mark).
    per_mark = timed.withColumn(
        "_m", F.greatest(F.ceil(F.col("_us") / F.lit(step)) * F.lit(step), F.lit(first_mark))
    ).filter(F.col("_m") <= F.lit(last_mark)).groupBy("instrument", "_m").agg(F.max("seq_num").alias("_s"))
    # Carry each instrument's running maximum forward over the marks until its next active mark.
    per_mark = running(per_mark, ["instrument"], "_m", ["_s"], "max", prefix="run", bits=40)
    nxt = neighbor(per_mark, ["instrument"], "_m", [], direction="next", prefix="next", bits=40)
    until = F.coalesce(F.col("next_m") - F.lit(step), F.lit(last_mark))
    spans = nxt.select(
        "instrument", F.explode(F.sequence(F.col("_m"), until, F.lit(step))).alias("_mark"), F.col("run_s").alias("seq_num")
    ).filter(F.col("_mark") <= F.lit(last_mark))
    return spans.select("instrument", F.timestamp_micros(F.col("_mark")).alias("mark"), "seq_num")


def book_snapshot_at_times(
    events: DataFrame, actions: DataFrame, versions: DataFrame, every_seconds: int = 300
) -> DataFrame:
    """Best bid and ask of every instrument after its last event at each mark (see `events_at_marks`).

    `events` must be positioned.
    """
    marks = events_at_marks(events, every_seconds)
    points = _points_at_seq(events, marks)
    best = best_around(points, versions, carry=["seq_num"]).select("instrument", "seq_num", *_sides("after"))
    return marks.join(best, ["instrument", "seq_num"]).select(
        "instrument", "mark", "seq_num", "bid_price", "bid_size", "ask_price", "ask_size"
    )


def opening_actions(book_open: DataFrame) -> DataFrame:
    """Opening-book rows as add actions at position 0, ordered among themselves by `tie` if
    `book_open` has that column, else by their seq_num."""
    opening = book_open.dropDuplicates(["instrument", "side", "order_id"])
    return opening.select(
        "instrument",
        "seq_num",
        "time",
        F.lit("add").alias("action"),
        "side",
        "order_id",
        "price",
        F.col("size").alias("qty"),
        F.lit(0).alias("sub"),
        F.lit(0).cast("bigint").alias("pos"),
        F.lit(None).cast("bigint").alias("positions"),
        F.lit(0).cast("bigint").alias("ord"),
        F.col("tie" if "tie" in book_open.columns else "seq_num").cast("bigint").alias("tie"),
    )


def resumed_state(events: DataFrame, book_open: DataFrame, bits: int | None = None, stage_to: str | None = None):
    """Positioned events (shifted by one) and versions of books that start from `book_open`.

    Position 0 of every instrument is the opening book; events take positions 1, 2, ...
    Instruments with opening orders but no events get one position, so their orders stay
    live through it.
    """
    ev = stage(positioned_events(events, bits=bits or SEQ_BITS, offset=1), stage_to)
    acts = book_actions(ev)
    counts = ev.select("instrument", "positions").distinct()
    opening = opening_actions(book_open).drop("positions").join(counts, "instrument", "left").withColumn(
        "positions", F.coalesce(F.col("positions"), F.lit(1).cast("bigint"))
    )
    all_actions = acts.unionByName(opening.select(*acts.columns))
    return ev, all_actions, versions_from_actions(all_actions, bits=bits)


def book_close_snapshot(versions: DataFrame) -> DataFrame:
    """Versions still live after each instrument's last event, in the opening-book layout."""
    return versions.filter(F.col("pos_to").isNull()).select(
        "instrument", "side", "time", "price", "size", "order_id", F.col("valid_from").alias("seq_num")
    )


__all__ = [
    "book_versions",
    "snapshot_point",
    "book_snapshot",
    "book_price_rank",
    "book_best",
    "book_top_n",
    "book_depth_levels",
    "book_side_counts",
    "book_best_asof",
    "action_reports",
    "book_add",
    "book_delete",
    "book_update",
    "order_lifetimes",
    "unmatched_trades",
    "book_snapshot_at_times",
    "resumed_state",
    "book_close_snapshot",
    "version_entry",
]


# Reference SQL (DuckDB) over the table `l3_events` (and `book_open`), written the plain way:
# versions by `lead`, book states by range joins, ranks by window functions.
_E = CLEAN_EVENTS_SQL
_V = versions_sql(CLEAN_EVENTS_SQL)
_B = best_after_events_sql(CLEAN_EVENTS_SQL)

BOOK_VERSIONS_SQL = f"SELECT instrument, side, order_id, time, price, size, valid_from, valid_to FROM ({_V}) v"

SNAPSHOT_POINT_SQL = f"""
SELECT seq_num FROM (
  SELECT seq_num, row_number() OVER (ORDER BY seq_num) AS rn, count(*) OVER () AS n
  FROM (SELECT DISTINCT seq_num FROM ({_E}) e) d
) r WHERE rn = (n + 1) // 2
"""

BOOK_SNAPSHOT_SQL = f"""
SELECT instrument, side, order_id, price, size, time, valid_from
FROM ({_V}) v, ({SNAPSHOT_POINT_SQL}) s
WHERE v.valid_from <= s.seq_num AND (v.valid_to IS NULL OR v.valid_to > s.seq_num)
"""

BOOK_PRICE_RANK_SQL = f"""
SELECT instrument, side, order_id, price, size, valid_from,
       row_number() OVER (PARTITION BY instrument, side
                          ORDER BY CASE WHEN side = 'BUY' THEN -price ELSE price END, valid_from, order_id) AS rank
FROM ({BOOK_SNAPSHOT_SQL}) s
"""

BOOK_BEST_SQL = f"SELECT instrument, side, order_id, price, size, valid_from FROM ({BOOK_PRICE_RANK_SQL}) r WHERE rank = 1"

BOOK_TOP_N_SQL = f"SELECT * FROM ({BOOK_PRICE_RANK_SQL}) r WHERE rank <= 5"

BOOK_DEPTH_LEVELS_SQL = f"""
SELECT instrument, side, level, price, total_size, orders FROM (
  SELECT instrument, side, price, sum(size) AS total_size, count(*) AS orders,
         row_number() OVER (PARTITION BY instrument, side
                            ORDER BY CASE WHEN side = 'BUY' THEN -price ELSE price END) AS level
  FROM ({BOOK_SNAPSHOT_SQL}) s GROUP BY instrument, side, price
) l WHERE level <= 10
"""

BOOK_SIDE_COUNTS_SQL = f"SELECT instrument, seq_num, bids, asks FROM ({_B}) b"

BOOK_BEST_ASOF_SQL = f"""
SELECT instrument, seq_num,
       lag(bid_order_id) OVER w AS bid_order_id, lag(bid_price) OVER w AS bid_price,
       lag(bid_size) OVER w AS bid_size, lag(ask_order_id) OVER w AS ask_order_id,
       lag(ask_price) OVER w AS ask_price, lag(ask_size) OVER w AS ask_size
FROM ({_B}) b
WINDOW w AS (PARTITION BY instrument ORDER BY seq_num)
"""

_PREV_ACTION_SQL = f"""
SELECT *, lag(action) OVER w AS prev_action, lag(price) OVER w AS prev_price, lag(qty) OVER w AS prev_qty
FROM ({routed_actions_sql(CLEAN_EVENTS_SQL)}) a
WHERE action <> 'trade'
WINDOW w AS (PARTITION BY instrument, side, order_id ORDER BY seq_num, sub)
"""

BOOK_ADD_SQL = f"""
SELECT instrument, side, order_id, seq_num, price, qty AS size,
       coalesce(prev_action IN ('add', 'update'), false) AS replaced
FROM ({_PREV_ACTION_SQL}) p WHERE action = 'add'
"""

BOOK_DELETE_SQL = f"""
SELECT instrument, side, order_id, seq_num,
       coalesce(prev_action IN ('add', 'update'), false) AS removed,
       CASE WHEN prev_action IN ('add', 'update') THEN prev_price END AS removed_price,
       CASE WHEN prev_action IN ('add', 'update') THEN prev_qty END AS removed_size
FROM ({_PREV_ACTION_SQL}) p WHERE action = 'delete'
"""

BOOK_UPDATE_SQL = f"""
SELECT instrument, side, order_id, seq_num, price, qty AS size,
       coalesce(prev_action IN ('add', 'update'), false) AS found,
       CASE WHEN prev_action IN ('add', 'update') THEN prev_price END AS old_price,
       CASE WHEN prev_action IN ('add', 'update') THEN prev_qty END AS old_size
FROM ({_PREV_ACTION_SQL}) p WHERE action = 'update'
"""

ORDER_LIFETIMES_SQL = f"""
SELECT instrument, side, order_id, count(*) AS versions, min(valid_from) AS first_seq,
       arg_max(struct_pack(t := valid_to), valid_from).t AS last_seq,
       arg_max(valid_to IS NULL, valid_from) AS live_at_end
FROM ({_V}) v GROUP BY instrument, side, order_id
"""

UNMATCHED_TRADES_SQL = f"""
SELECT t.instrument, t.seq_num, t.side, t.order_id, t.price, t.qty
FROM ({routed_actions_sql(CLEAN_EVENTS_SQL)}) t
WHERE t.action = 'trade' AND NOT EXISTS (
  SELECT 1 FROM ({_V}) v
  WHERE v.instrument = t.instrument AND v.side = t.side AND v.order_id = t.order_id
    AND v.valid_from < t.seq_num AND (v.valid_to IS NULL OR v.valid_to >= t.seq_num))
"""

# Versions of books that start from `book_open`: opening orders are adds before every event.
RESUMED_VERSIONS_SQL = f"""
WITH acts AS (
  SELECT instrument, seq_num, time, 'add' AS action, 0 AS sub, side, order_id, price, size AS qty, seq_num AS tie
  FROM (SELECT DISTINCT ON (instrument, side, order_id) * FROM book_open) o
  UNION ALL
  SELECT instrument, seq_num, time, action, sub, side, order_id, price, qty, sub AS tie
  FROM ({routed_actions_sql(CLEAN_EVENTS_SQL)}) a WHERE action <> 'trade'
), nxt AS (
  SELECT *, lead(seq_num) OVER (PARTITION BY instrument, side, order_id ORDER BY seq_num, sub) AS valid_to
  FROM acts
)
SELECT instrument, side, order_id, time, price, qty AS size, seq_num AS valid_from, valid_to, tie
FROM nxt WHERE action IN ('add', 'update') AND (valid_to IS NULL OR valid_to <> seq_num)
"""

BOOK_CLOSE_SNAPSHOT_SQL = f"""
SELECT instrument, side, time, price, size, order_id, valid_from AS seq_num
FROM ({RESUMED_VERSIONS_SQL}) v WHERE valid_to IS NULL
"""
