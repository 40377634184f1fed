"""Orders that were cancelled and entered again under new ids, followed as chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookline.functions import event_time
from bookline.functions.columns import event_time_sql
from bookline.operators.actions import routed_actions_sql
from bookline.operators.book import ORDER_KEY, SLOTS
from bookline.operators.sequence import DEFAULT_BITS, neighbor, running
from bookline.operators.validation import CLEAN_EVENTS_SQL


def order_lives(actions: DataFrame) -> DataFrame:
    """Positioned adds, updates and deletes with `life`, which tells apart the orders that reuse an id.

    A life begins with an add or update of an id that does not rest (`begins`) and ends with its
    delete (`ends`). Within an instrument, `life` is the place of its first action. Deletes of ids that do
    not rest are left out. `qty` of a delete is the size that it removes.
    """
    acts = actions.where("action != 'trade'").select(
        *ORDER_KEY, "seq_num", "pos", "ord", "action", "price", "qty", F.unix_micros(event_time(F.col("time"))).alias("us")
    )
    acts = neighbor(acts, ORDER_KEY, "ord", ["action", "qty"], bits=None)
    resting = F.coalesce(F.col("prev_action") != "delete", F.lit(False))
    ends = F.col("action") == "delete"
    acts = acts.where(resting | ~ends).withColumns({"begins": ~ends & ~resting, "ends": ends})
    acts = acts.withColumns({"qty": F.when(ends, F.col("prev_qty")).otherwise(F.col("qty")), "start": F.when(F.col("begins"), F.col("ord"))})
    return running(acts, ORDER_KEY, "ord", ["start"], "max", prefix="_", bits=None).withColumnRenamed("_start", "life")


def replacements(lives: DataFrame, within_seconds: float = 1.0, bits: int = DEFAULT_BITS) -> DataFrame:
    """Links (instrument, life, earlier) from each order to the cancelled one that it replaces.

    An order replaces another if, of all entries and cancels with its instrument, side and size, the
    last one before it is the other's cancel, at most `within_seconds` of event time ago, under another
    id. A cancel in the same row counts as before it. So each order replaces at most one, and is
    replaced by at most one.
    """
    turns = lives.where("begins OR ends").select(
        "instrument", "side", "qty", "order_id", "life", "us", "ends",
        (F.col("pos") * SLOTS + F.when(F.col("ends"), 0).otherwise(F.col("ord") % SLOTS + 1)).alias("at"),
    )
    turns = neighbor(turns, ["instrument", "side", "qty"], "at", ["order_id", "life", "us", "ends"], bits=bits)
    soon = F.col("us") - F.col("prev_us") <= int(within_seconds * 1_000_000)
    linked = turns.where(~F.col("ends") & F.col("prev_ends") & (F.col("order_id") != F.col("prev_order_id")) & soon)
    return linked.select("instrument", "life", F.col("prev_life").alias("earlier"))


def chain_starts(links: DataFrame, folder: str) -> DataFrame:
    """For each linked life the first one of its chain, `first`, and the number of `steps` to it.

    Every life points to an earlier one, and in each round to what that one points to, so the number of
    rounds is the logarithm of the longest chain. Each round is written below `folder`.
    """
    spark = links.sparkSession
    pointers = links.select("instrument", "life", F.col("earlier").alias("first"), F.lit(1).cast("bigint").alias("steps"))
    step, moved = 0, True
    while moved:
        path = f"{folder}/round-{step}"
        pointers.write.parquet(path)
        pointers = spark.read.parquet(path)
        moved = step == 0 or not pointers.where("moved").isEmpty()
        known = pointers.select("instrument", "life", "first", "steps")
        further = known.select("instrument", F.col("life").alias("first"), F.col("first").alias("before"), F.col("steps").alias("more"))
        pointers = known.join(further, ["instrument", "first"], "left").select(
            "instrument", "life", F.coalesce("before", "first").alias("first"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("before").isNotNull().alias("moved"),
        )
        step += 1
    return known


def replace_chains(actions: DataFrame, folder: str, within_seconds: float = 1.0, bits: int = DEFAULT_BITS) -> DataFrame:
    """One row per order that replaces another or is replaced, with its chain and its place there.

    `chain_seq` and `chain_order_id` name the chain's first order, `step` counts from 0 and `chain_orders`
    is the chain's length. `seq_num`, `price` and `size` are those of the order's entry. `actions` must be positioned;
    `folder` takes intermediate tables.
    """
    lives = order_lives(actions)
    lives.write.parquet(f"{folder}/lives")
    lives = actions.sparkSession.read.parquet(f"{folder}/lives")
    members = chain_starts(replacements(lives, within_seconds, bits), f"{folder}/chains")
    sizes = members.groupBy("instrument", "first").agg((F.max("steps") + 1).alias("chain_orders"))
    heads = sizes.select("instrument", F.col("first").alias("life"), "first", F.lit(0).cast("bigint").alias("steps"))
    entries = lives.where("begins").select("instrument", "life", "side", "order_id", "seq_num", "price", F.col("qty").alias("size"))
    firsts = entries.select(
        "instrument", F.col("life").alias("first"), F.col("seq_num").alias("chain_seq"), F.col("order_id").alias("chain_order_id")
    )
    chains = members.unionByName(heads).join(sizes, ["instrument", "first"]).join(firsts, ["instrument", "first"])
    return chains.join(entries, ["instrument", "life"]).select(
        "instrument", "side", "chain_seq", "chain_order_id", F.col("steps").alias("step"), "order_id", "seq_num", "price", "size", "chain_orders"
    )


# Reference SQL (DuckDB) over `l3_events`: links between orders, followed one by one from each chain's first order.
REPLACE_CHAINS_SQL = f"""
WITH RECURSIVE a AS (
  SELECT *, lag(action) OVER w AS prev_action, lag(qty) OVER w AS prev_qty
  FROM ({routed_actions_sql(CLEAN_EVENTS_SQL)}) r WHERE action <> 'trade'
  WINDOW w AS (PARTITION BY instrument, side, order_id ORDER BY seq_num, sub)
),
l AS (
  SELECT instrument, side, order_id, seq_num, sub, price, {event_time_sql("time")} AS ts, action = 'delete' AS ends,
         CASE WHEN action = 'delete' THEN prev_qty ELSE qty END AS size,
         action <> 'delete' AND coalesce(prev_action, 'delete') = 'delete' AS begins
  FROM a WHERE action <> 'delete' OR coalesce(prev_action, 'delete') <> 'delete'
),
s AS (
  SELECT *, max(CASE WHEN begins THEN seq_num * 4 + sub END)
              OVER (PARTITION BY instrument, side, order_id ORDER BY seq_num, sub) AS life FROM l
),
t AS (
  SELECT *, lag(ends) OVER w AS prev_ends, lag(life) OVER w AS prev_life, lag(order_id) OVER w AS prev_id, lag(ts) OVER w AS prev_ts
  FROM s WHERE begins OR ends
  WINDOW w AS (PARTITION BY instrument, side, size ORDER BY seq_num, NOT ends, sub)
),
k AS (
  SELECT instrument, life, prev_life FROM t
  WHERE begins AND prev_ends AND order_id <> prev_id AND ts - prev_ts <= INTERVAL 1 SECOND
),
c AS (
  SELECT DISTINCT instrument, prev_life AS first, prev_life AS life, 0 AS step FROM k
  WHERE (instrument, prev_life) NOT IN (SELECT (instrument, life) FROM k)
  UNION ALL
  SELECT k.instrument, c.first, k.life, c.step + 1 FROM c JOIN k ON k.instrument = c.instrument AND k.prev_life = c.life
)
SELECT c.instrument, o.side, f.seq_num AS chain_seq, f.order_id AS chain_order_id, c.step, o.order_id, o.seq_num, o.price, o.size,
       count(*) OVER (PARTITION BY c.instrument, c.first) AS chain_orders
FROM c
JOIN s o ON o.begins AND o.instrument = c.instrument AND o.life = c.life
JOIN s f ON f.begins AND f.instrument = c.instrument AND f.life = c.first
"""
