"""Point-in-interval ("stabbing") lookups as equi-joins over dyadic blocks.

Spark has no interval join: a range condition `lo <= p < hi` plans as a nested
loop or as a quadratic join per key. Instead, each half-open interval
`[lo, hi)` over integer positions is cut into its canonical aligned blocks
(at most two per level `k`, each covering `[j * 2**k, (j + 1) * 2**k)`), and
each point `p` visits one block per level, `p >> k`. A point lies in an
interval exactly when one of its blocks is one of the interval's blocks, so
any decomposable aggregate (min, count, sum) over the intervals containing a
point is the same aggregate over the block aggregates it visits.

Cost is O((intervals + points) * log(positions)), independent of how many
intervals overlap. Blocks above level `fine_bits` are repeated once per
`2**fine_bits`-wide slice they span, and points look them up by slice, so no
join key receives more than `2**fine_bits` points however large a key grows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_FINE_BITS = 10


def floor_log2(x: Column) -> Column:
    """Exact floor(log2(x)) for a positive bigint, from its binary digits."""
    return F.length(F.bin(x)) - F.lit(1)


def interval_blocks(intervals: DataFrame, lo: str, hi: str) -> DataFrame:
    """Explode each interval `[lo, hi)` into its canonical blocks, adding `level` and `node`.

    At level k the interval covers whole blocks `ceil(lo / 2**k) .. floor(hi / 2**k) - 1`;
    a block is canonical when its sibling is not covered, so each level contributes at
    most its first block (if odd) and its last block (if its successor is odd). Empty
    intervals (hi <= lo) give no rows. Plain `explode` keeps the expressions compiled.
    """
    top = F.length(F.bin(F.col(hi) - F.col(lo))) - F.lit(1)
    levels = intervals.filter(F.col(hi) > F.col(lo)).select(
        "*", F.explode(F.sequence(F.lit(0), top.cast("int"))).alias("level")
    )
    first = F.expr(f"shiftright({lo} + shiftleft(1L, level) - 1, level)")
    last = F.expr(f"shiftright({hi}, level)")
    left = F.when((first < last) & (first.bitwiseAND(F.lit(1)) == 1), first)
    right = F.when((first < last) & (last.bitwiseAND(F.lit(1)) == 1), last - F.lit(1))
    nodes = levels.select("*", F.explode(F.array(left, right)).alias("node"))
    return nodes.filter(F.col("node").isNotNull())


def slice_blocks(blocks: DataFrame, fine_bits: int = DEFAULT_FINE_BITS) -> DataFrame:
    """Add the lookup slice `t` to aggregated blocks (`level`, `node`).

    Blocks at levels up to `fine_bits` have one slice, `t = node`. Higher blocks
    are repeated over the `2**(level - fine_bits)` slices of width `2**fine_bits`
    that they span. That repetition adds at most one row per slice of positions and
    level, a `2**-fine_bits` share of the points.
    """
    f = int(fine_bits)
    t = F.expr(
        f"""explode(IF(level <= {f}, array(node),
                sequence(shiftleft(node, level - {f}), shiftleft(node + 1, level - {f}) - 1)))"""
    )
    return blocks.select("*", t.alias("t"))


def point_probes(
    points: DataFrame,
    pos: str,
    positions: str,
    fine_bits: int = DEFAULT_FINE_BITS,
    with_previous: bool = True,
) -> DataFrame:
    """Explode each point into its lookup rows (`level`, `t`, `at_pos`, `at_prev`).

    `positions` is the number of positions of the point's key (positions run from 0 to
    positions - 1); levels above floor(log2(positions)) hold no block and are skipped.
    With `with_previous`, each row also serves position `pos - 1` when that position
    visits the same slice, and separate rows are added where it does not, so one join
    answers "after this point" and "after the previous point" together.
    """
    f = int(fine_bits)
    top = F.length(F.bin(F.greatest(F.col(positions), F.lit(1)))) - F.lit(1)
    levels = points.select("*", F.explode(F.sequence(F.lit(0), top.cast("int"))).alias("level"))
    t_pos = F.expr(f"shiftright({pos}, least(level, {f}))")
    if not with_previous:
        return levels.select("*", t_pos.alias("t"), F.lit(True).alias("at_pos"), F.lit(False).alias("at_prev"))
    t_prev = F.expr(f"shiftright({pos} - 1, least(level, {f}))")
    has_prev = F.col(pos) >= 1
    # 0: one row serving both positions; 1: the position only; 2: the previous position only.
    kinds = (
        F.when(has_prev & (t_pos == t_prev), F.array(F.lit(0)))
        .when(has_prev, F.array(F.lit(1), F.lit(2)))
        .otherwise(F.array(F.lit(1)))
    )
    rows = levels.select("*", F.explode(kinds).alias("_kind"))
    return rows.select(
        *[c for c in levels.columns],
        F.when(F.col("_kind") == 2, t_prev).otherwise(t_pos).alias("t"),
        (F.col("_kind") != 2).alias("at_pos"),
        (F.col("_kind") != 1).alias("at_prev"),
    )


def stab(
    points: DataFrame,
    blocks: DataFrame,
    keys: Sequence[str],
    pos: str,
    positions: str,
    fine_bits: int = DEFAULT_FINE_BITS,
    with_previous: bool = True,
) -> DataFrame:
    """Join each point's lookup rows to the aggregated blocks of its key.

    `blocks` holds `keys`, `level`, `node` and aggregate columns. The result has one row
    per lookup row of `points`, with the matching block's aggregate columns (null when
    no block matches); group it by the point to finish the aggregate.
    """
    probes = point_probes(points, pos, positions, fine_bits, with_previous)
    sliced = slice_blocks(blocks, fine_bits).drop("node")
    # The blocks are the smaller side: hash them per partition and stream the probes
    # through, instead of sorting both sides.
    return probes.join(sliced, [*keys, "level", "t"], "left")


def first_covering(starts: np.ndarray, ends: np.ndarray, places: int) -> np.ndarray:
    """For each place from 0 to `places` - 1, the number of the first interval `[start, end)` that covers it.

    Places that no interval covers get the number of intervals. An interval is the union of two runs
    of 2**k places; each run keeps its first interval and hands it down to its halves.
    """
    none = len(starts)
    ends = np.minimum(ends, places)
    some = np.flatnonzero(starts < ends)
    starts, ends = starts[some], ends[some]
    powers = np.frexp(ends - starts)[1] - 1
    first = np.full((int(powers.max(initial=0)) + 1, places), none)
    np.minimum.at(first, (powers, starts), some)
    np.minimum.at(first, (powers, ends - (1 << powers)), some)
    for power in range(len(first) - 1, 0, -1):
        half, whole = 1 << (power - 1), first[power]
        np.minimum(first[power - 1], whole, out=first[power - 1])
        np.minimum(first[power - 1][half:], whole[:-half], out=first[power - 1][half:])
    return first[0]
