"""Order books as order versions with validity intervals.

Every instrument's valid events are numbered 0, 1, 2, ... in `seq_num` order
(`positions`), so "after the previous event" is simply "after position p - 1",
whatever the gaps in `seq_num`. Each add or update opens a *version* of
(instrument, side, order_id) at its event's position; the next add, update or
delete of the same order closes it. The book after position p is the set of
versions with `pos_from <= p < pos_to`.

Versions are found with a `lead` per order, and the best version at each point
within its stretch of positions (`best_around`), so neither step puts one
instrument on one task.

Best-version priority: the lowest `rank_price` (-price for bids, price for
asks), then the earlier start, then the earlier action within the start row
(`tie`), then the earlier piece (trades split a version into pieces).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from bookline.operators.actions import BOOK_ORDER, route_events, routed_actions_sql
from bookline.operators.intervals import first_covering, interval_blocks, stab
from bookline.operators.sequence import SEQ_BITS, neighbor, row_index
from bookline.plans.workspace import ship_code

ORDER_KEY = ["instrument", "side", "order_id"]

# Slots per event position in the combined (position, action) order.
SLOTS = 4

# Points and versions meet in chunks of 2**CHUNK_BITS positions.
CHUNK_BITS = 14


def positioned_events(events: DataFrame, bits: int = SEQ_BITS, offset: int = 0) -> DataFrame:
    """Add `pos`, the event's 0-based rank in `seq_num` order within its instrument, and
    `positions`, the instrument's number of events. `offset` shifts both, leaving
    positions 0..offset-1 free for an opening book. The books have no use for `recv_ts` and `copies`."""
    df = row_index(events.drop("recv_ts", "copies"), ["instrument"], "seq_num", index="pos", count="positions", bits=bits)
    if offset:
        df = df.withColumn("pos", F.col("pos") + F.lit(offset)).withColumn(
            "positions", F.col("positions") + F.lit(offset)
        )
    return df


def book_actions(events: DataFrame, order=BOOK_ORDER) -> DataFrame:
    """Route positioned events into actions, keeping `pos`, `positions` and adding `ord` and `tie`."""
    acts = route_events(events, order=order, carry=["pos", "positions"])
    return acts.withColumn("ord", F.col("pos") * F.lit(SLOTS) + F.col("sub")).withColumn(
        "tie", F.col("sub").cast("bigint")
    )


def versions_from_actions(actions: DataFrame, bits: int | None = None) -> DataFrame:
    """Order versions from positioned actions (trades are ignored).

    Columns: instrument, side, order_id, time, price, size, valid_from, valid_to (seq_num
    of the opening and closing actions; valid_to null while open), pos_from, pos_to,
    positions, tie. A version opened and closed within one row is left out.
    """
    acts = actions.filter(F.col("action") != "trade")
    nxt = neighbor(acts, ORDER_KEY, "ord", ["seq_num"], direction="next", prefix="next_", bits=bits)
    versions = nxt.filter(F.col("action").isin("add", "update")).select(
        "instrument",
        "side",
        "order_id",
        "time",
        "price",
        F.col("qty").alias("size"),
        F.col("seq_num").alias("valid_from"),
        F.col("next_seq_num").alias("valid_to"),
        F.col("pos").alias("pos_from"),
        F.shiftright(F.col("next_ord"), 2).alias("pos_to"),
        "positions",
        "tie",
    )
    return versions.filter(F.col("pos_to").isNull() | (F.col("pos_to") != F.col("pos_from")))


def rank_price(side: Column, price: Column) -> Column:
    """Price in priority order: lower is better on both sides."""
    return F.when(side == "BUY", -price).otherwise(price)


def version_entry(piece: Column | None = None) -> Column:
    """The struct whose minimum is the best version: priority fields first, then values."""
    return F.struct(
        rank_price(F.col("side"), F.col("price")).alias("rk"),
        F.col("pos_from").alias("start"),
        F.col("tie"),
        (piece if piece is not None else F.lit(0).cast("bigint")).alias("piece"),
        F.col("order_id"),
        F.col("price"),
        F.col("size"),
    )


def prioritized(versions: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `prio`, one bigint whose order is the best-version order of each book side.

    Prices are replaced by their dense rank among the distinct prices that `entries`
    (adds and updates, a superset of the versions' prices) hold on the side; a book has
    far fewer distinct prices than orders. The rank counts in steps of the instrument's
    number of start keys, so rank and start share the bigint by need: a session of a
    billion events could hold two billion prices. Minimums over a bigint run as hash
    aggregates, where a struct would need sort-based aggregation.
    """
    rk = rank_price(F.col("side"), F.col("price"))
    levels = entries.filter(F.col("action").isin("add", "update")).select(
        "instrument", "side", rk.alias("_rk")
    ).distinct()
    w = Window.partitionBy("instrument", "side").orderBy("_rk")
    levels = levels.withColumn("_pr", (F.row_number().over(w) - 1).cast("bigint"))
    v = versions.withColumn("_rk", rk).join(levels, ["instrument", "side", "_rk"])
    packed = F.col("_pr") * start_key(F.col("positions"), F.lit(0)) + start_key(F.col("pos_from"), F.col("tie"))
    return v.withColumn("prio", packed).drop("_rk", "_pr")


def start_key(pos: Column, tie: Column) -> Column:
    """The lower part of a priority key: which action of which event started the version."""
    return pos * F.lit(SLOTS) + tie


def _start_of(prio: Column) -> Column:
    return prio % start_key(F.col("positions"), F.lit(0))


def _chunk_pieces(versions: DataFrame, points: DataFrame, bits: int) -> DataFrame:
    """What is live in each chunk of 2**`bits` positions: (book, chunk, side, entry, start, end).

    `start` and `end` count from the position before the chunk. Each version gives a row to the chunks
    in which it starts and ends. Of the versions live throughout a chunk only the best matters, which
    is found by the interval index over whole chunks.
    """
    width = (1 << bits) + 1
    # The index asks for an instrument. Asking here too lets both uses read the same shuffled versions.
    lives = versions.where("instrument IS NOT NULL").select(
        "instrument", "side", "entry", "pos_from", "pos_to", F.shiftright("pos_from", bits).alias("first"),
        F.coalesce(F.shiftright("pos_to", bits), F.shiftright("positions", bits) + 1).alias("last"),
    )

    def place(pos: str, chunk: str) -> Column:
        return (F.col(pos) - F.shiftleft(chunk, bits) + 1).cast("int")

    def piece(chunk: str, start: Column, end: Column) -> Column:
        return F.struct(F.col(chunk).alias("chunk"), start.alias("start"), end.alias("end"))

    opened = piece("first", place("pos_from", "first"), F.when(F.col("first") == F.col("last"), place("pos_to", "last")).otherwise(width))
    closed = F.when(F.col("pos_to").isNotNull() & (F.col("first") < F.col("last")), piece("last", F.lit(0), place("pos_to", "last")))
    ends = lives.select("instrument", "side", "entry", F.explode(F.array(opened, closed)).alias("piece")).where("piece IS NOT NULL")

    through = lives.where("first + 1 < last").select("instrument", "side", "entry", (F.col("first") + 1).alias("first"), "last")
    blocks = interval_blocks(through, "first", "last").groupBy("instrument", "side", "level", "node").agg(F.min("entry").alias("entry"))
    chunks = points.select(
        "instrument", F.shiftright("pos", bits).alias("chunk"), (F.shiftright("positions", bits) + 1).alias("chunks")
    ).distinct()
    best = stab(chunks, blocks, ["instrument"], "chunk", "chunks", with_previous=False).where("entry IS NOT NULL")
    best = best.groupBy("instrument", "side", "chunk").agg(F.min("entry").alias("entry"))
    whole = best.select("instrument", "side", "entry", "chunk", F.lit(0).alias("start"), F.lit(width).alias("end"))
    return ends.select("instrument", "side", "entry", "piece.*").unionByName(whole).withColumnRenamed("instrument", "book")


def best_around(
    points: DataFrame, versions: DataFrame, carry: Sequence[str] = (), entry: Column | None = None, bits: int = CHUNK_BITS
) -> DataFrame:
    """For each point (instrument, pos, positions), the best bid and ask entries after
    position pos (`bid_after`, `ask_after`) and after pos - 1 (`bid_before`, `ask_before`).
    Null entries mean an empty side. `carry` columns of the points are passed through.

    `entry` is a struct whose order is the priority of the versions (`version_entry` by default).
    Points meet the versions of their chunk of 2**`bits` positions, so every point and every start
    or end of a version is shuffled once, however long the book's history.
    """
    ship_code(points.sparkSession)
    versions = versions.withColumn("entry", entry if entry is not None else version_entry())
    pieces = _chunk_pieces(versions, points, bits)
    wanted = points.select("instrument", F.shiftright("pos", bits).alias("chunk"), "pos", "positions", *carry)
    kept = ["instrument", "pos", "positions", *carry]
    found = ["bid_after", "bid_before", "ask_after", "ask_before"]
    schema = StructType([*wanted.select(*kept).schema, *[StructField(name, pieces.schema["entry"].dataType) for name in found]])

    def look_up(wanted: pa.Table, pieces: pa.Table) -> pa.Table:
        columns = [wanted[name] for name in kept]
        places = (wanted["pos"].to_numpy() & ((1 << bits) - 1)) + 1
        for side in ("BUY", "SELL"):
            rows = pieces.filter(pc.equal(pieces["side"], side))
            entries = rows["entry"].combine_chunks()
            fields = pa.RecordBatch.from_struct_array(entries)
            order = pc.sort_indices(fields, [(name, "ascending") for name in fields.schema.names]).to_numpy().astype(np.int64)
            starts, ends = rows["start"].to_numpy()[order], rows["end"].to_numpy()[order]
            best = first_covering(starts, ends, int(places.max(initial=0)) + 1)
            order = np.append(order, 0)
            for at in (best[places], best[places - 1]):
                columns.append(entries.take(pa.array(order[at], mask=at == len(rows))))
        return pa.table(columns, names=[*kept, *found])

    return wanted.groupBy("instrument", "chunk").cogroup(pieces.groupBy("book", "chunk")).applyInArrow(look_up, schema)


def stage(df: DataFrame, path: str | None) -> DataFrame:
    """Write `df` as parquet at `path` and read it back, or return it unchanged without a path.

    Staging the positioned events once lets the version branch and the lookup branch of a
    plan read the same table instead of recomputing validation and positions each, and
    cuts the lineage there.
    """
    if not path:
        return df
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def book_state(events: DataFrame, bits: int | None = None, stage_to: str | None = None):
    """Positioned events, their actions and the versions of every book, from clean events.

    With `stage_to`, the positioned events are written there once and read back.
    """
    ev = stage(positioned_events(events, bits=bits or SEQ_BITS), stage_to)
    acts = book_actions(ev)
    return ev, acts, versions_from_actions(acts, bits=bits)


def versions_sql(events_sql: str) -> str:
    """Reference SQL (DuckDB) for the order versions of the events of `events_sql`, in seq_num terms."""
    return f"""
WITH acts AS ({routed_actions_sql(events_sql)}),
nxt AS (
  SELECT *, lead(seq_num) OVER (PARTITION BY instrument, side, order_id ORDER BY seq_num, sub) AS valid_to
  FROM acts WHERE action <> 'trade'
)
SELECT instrument, side, order_id, time, price, qty AS size, seq_num AS valid_from, valid_to, sub
FROM nxt
WHERE action IN ('add', 'update') AND (valid_to IS NULL OR valid_to <> seq_num)
"""


def best_after_events_sql(events_sql: str) -> str:
    """Reference SQL (DuckDB): for every event, the best bid and ask version after it, found by a
    plain range join of events to the versions live after them. One row per event, with
    bid_* and ask_* (order_id, price, size, valid_from, sub), null for an empty side."""
    return f"""
WITH ev AS ({events_sql}),
v AS ({versions_sql(events_sql)}),
live AS (
  SELECT e.instrument, e.seq_num, v.side, v.order_id, v.price, v.size, v.valid_from, v.sub,
         row_number() OVER (PARTITION BY e.instrument, e.seq_num, v.side
                            ORDER BY CASE WHEN v.side = 'BUY' THEN -v.price ELSE v.price END,
                                     v.valid_from, v.sub) AS rk,
         count(*) OVER (PARTITION BY e.instrument, e.seq_num, v.side) AS n
  FROM ev e JOIN v ON v.instrument = e.instrument AND v.valid_from <= e.seq_num
                  AND (v.valid_to IS NULL OR v.valid_to > e.seq_num)
)
SELECT e.instrument, e.seq_num, e.time,
       b.order_id AS bid_order_id, b.price AS bid_price, b.size AS bid_size,
       b.valid_from AS bid_from, b.sub AS bid_sub, coalesce(b.n, 0) AS bids,
       a.order_id AS ask_order_id, a.price AS ask_price, a.size AS ask_size,
       a.valid_from AS ask_from, a.sub AS ask_sub, coalesce(a.n, 0) AS asks
FROM ev e
LEFT JOIN live b ON b.instrument = e.instrument AND b.seq_num = e.seq_num AND b.side = 'BUY' AND b.rk = 1
LEFT JOIN live a ON a.instrument = e.instrument AND a.seq_num = e.seq_num AND a.side = 'SELL' AND a.rk = 1
"""
