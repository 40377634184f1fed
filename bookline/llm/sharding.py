"""Shuffle rows into shards by a keyed permutation of their row numbers.

Row r of n goes to position p = permute(r), and p names its place: shard p mod k, slot p div k.
Shards differ by at most one row, slots have no gaps, and anyone who knows the seed and n can
compute where a row is, or which row is at a place, without looking at the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookline.plans.workspace import run_dir, write_table

_ROUNDS = 6
# The mixing constants of the SplitMix64 generator.
_STEP, _MIX_A, _MIX_B = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def _mixed(values: np.ndarray, key: int) -> np.ndarray:
    x = values + np.uint64(key * _STEP & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_MIX_A)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(_MIX_B)
    return x ^ (x >> np.uint64(31))


def _feistel(values: np.ndarray, half_bits: int, seed: int, backwards: bool) -> np.ndarray:
    """A permutation of the numbers of 2 * half_bits bits, or its inverse."""
    shift, mask = np.uint64(half_bits), np.uint64((1 << half_bits) - 1)
    left, right = values >> shift, values & mask
    for turn in reversed(range(_ROUNDS)) if backwards else range(_ROUNDS):
        key = seed * _ROUNDS + turn + 1
        if backwards:
            left, right = right ^ (_mixed(left, key) & mask), left
        else:
            left, right = right, left ^ (_mixed(right, key) & mask)
    return (left << shift) | right


def permute(numbers: np.ndarray, n: int, seed: int, backwards: bool = False) -> np.ndarray:
    """A pseudorandom permutation of 0 to n - 1, or with `backwards` its inverse.

    The Feistel network permutes a power of four below 4 * n. A value that leaves the range is
    permuted again until it returns, which keeps the whole a permutation of the range.
    """
    half_bits = max(1, -(-max(n - 1, 1).bit_length() // 2))
    out = _feistel(np.asarray(numbers).astype(np.uint64), half_bits, seed, backwards)
    while (outside := np.flatnonzero(out >= np.uint64(n))).size:
        out[outside] = _feistel(out[outside], half_bits, seed, backwards)
    return out.astype(np.int64)


def row_at(shard: int, slot: int, shards: int, n: int, seed: int) -> int:
    """The row number at a place: the inverse of what `shuffle_into_shards` does."""
    return int(permute(np.array([slot * shards + shard]), n, seed, backwards=True)[0])


def number_rows(rows: DataFrame, order_by: list[str | Column]) -> tuple[DataFrame, int]:
    """Add `row_number`, from 0 without gaps, in the order of `order_by`; also gives the number of rows.

    The rows are dealt out by ranges and written, numbered within each range. What is then
    summed up is one count per range. Rows that are equal in `order_by` are numbered in any order;
    they are spread over the ranges like others.
    """
    folder = run_dir(rows.sparkSession, "row-numbers")
    ties = F.monotonically_increasing_id()
    ranged = rows.withColumn("_tie", ties).repartitionByRange(*order_by, "_tie").sortWithinPartitions(*order_by, "_tie")
    placed = ranged.drop("_tie").withColumn("_place", F.monotonically_increasing_id())
    placed = write_table(placed, folder).withColumn("_range", F.shiftright("_place", 33))
    counts = {row["_range"]: row["count"] for row in placed.groupBy("_range").count().collect()}  # one per task
    before, firsts = 0, []
    for number in sorted(counts):
        firsts.append((number, before))
        before += counts[number]
    offsets = rows.sparkSession.createDataFrame(firsts, "_range long, _before long")
    within = F.col("_place").bitwiseAND((1 << 33) - 1)
    numbered = placed.join(F.broadcast(offsets), "_range")
    return numbered.select(*rows.columns, (F.col("_before") + within).alias("row_number")), before


def shuffle_into_shards(rows: DataFrame, order_by: list[str], shards: int = 16, seed: int = 0) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (from 0 without gaps in each shard) to `rows`.

    The place of a row depends only on its number in the order of `order_by`, on the number of rows
    and on the seed, never on how the table is partitioned. Null values sort first, and equal rows
    take neighbouring numbers. `order_by` should identify a row; pass narrow rows and join wide
    columns afterwards. An empty table gives no rows.
    """
    numbered, n = number_rows(rows, order_by)

    @F.pandas_udf("long")
    def position(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    placed = numbered.withColumn("_position", position("row_number"))
    return placed.selectExpr(
        *(f"`{name}`" for name in rows.columns),
        f"int(_position % {shards}) AS shard",
        f"_position div {shards} AS slot",
    )
