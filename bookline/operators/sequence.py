"""Ordered per-key windows that stay parallel when one key holds most of the rows.

A plain `Window.partitionBy(key).orderBy(order)` sends every row of a key to one
task, so a single hot instrument would be sorted by one core. These helpers
split each key into buckets of `order >> bits`, run the window inside each
bucket, and carry state across bucket edges through a small per-bucket summary:

* `neighbor` gives the previous or next row's values (`lag` / `lead`);
* `running_sum` gives inclusive prefix sums;
* `running_decayed` gives prefix sums in which older rows weigh less;
* `row_index` gives a dense 0-based position and the key's row count.

`order` must be a non-negative integer column, unique within a key, and keys
must be non-null. A bucket then holds at most `2**bits` rows of a key, and the
summary holds one row per non-empty bucket.

Keys that never have many rows, such as single orders, need no buckets: with
`bits=None`, `neighbor` and `running` shuffle the rows once, by key alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BITS = 20

# For buckets of `seq_num` within an instrument. The number counts the events of all instruments and may
# leave gaps, so narrower buckets would hold about one event each in a long feed.
SEQ_BITS = 26

_BKT = "_bkt"

# Half-lives in one stretch of `running_decayed`.
_SPAN = 256


def order_bucket(order: str, bits: int = DEFAULT_BITS) -> Column:
    """The bucket of `order` that a row belongs to."""
    return F.shiftright(F.col(order), bits)


def _with_bucket(df: DataFrame, order: str, bits: int) -> DataFrame:
    return df.withColumn(_BKT, order_bucket(order, bits))


def neighbor(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    direction: str = "prev",
    prefix: str | None = None,
    bits: int | None = DEFAULT_BITS,
    null_safe: bool = False,
    spread: Column | None = None,
) -> DataFrame:
    """Add `<prefix><col>` holding each col of the previous (or next) row of the same key.

    The neighbour's `order` value is added as `<prefix><order>`; it is null when the
    row has no neighbour, which tells a missing neighbour from a null value. With
    `null_safe`, keys may be null and null keys match each other. `spread` may tell the rows
    whose keys can reach into several buckets; neighbours in other buckets are sought for them only.
    """
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    prefix = prefix if prefix is not None else f"{direction}_"
    carried = [order] + [c for c in cols if c != order]
    keys = list(keys)
    toward, away = (F.lag, F.lead) if direction == "prev" else (F.lead, F.lag)
    if bits is None:
        whole = Window.partitionBy(*keys).orderBy(F.col(order).asc())
        return df.select("*", *[toward(c).over(whole).alias(f"{prefix}{c}") for c in carried])
    d = _with_bucket(df, order, bits)
    w = Window.partitionBy(*keys, _BKT).orderBy(F.col(order).asc())
    wide = d if spread is None else d.filter(spread)
    d = d.select("*", *[toward(c).over(w).alias(f"{prefix}{c}") for c in carried])
    # The row at the far edge of each bucket is the neighbour of the first row of the adjacent
    # non-empty bucket. There is one edge row per non-empty bucket, so shifting over the edges
    # skips empty buckets.
    edges = wide.withColumn("_edge", away(order).over(w).isNull()).filter("_edge").select(*keys, _BKT, *carried)
    wb = Window.partitionBy(*keys).orderBy(F.col(_BKT).asc())
    carry = edges.select(*keys, _BKT, *[toward(c).over(wb).alias(f"_carry_{c}") for c in carried])
    if null_safe:
        carry = carry.select(*[F.col(k).alias(f"_k_{k}") for k in [*keys, _BKT]],
                             *[f"_carry_{c}" for c in carried])
        cond = [d[k].eqNullSafe(carry[f"_k_{k}"]) for k in [*keys, _BKT]]
        out = d.join(carry, cond, "left")
    else:
        out = d.join(carry, [*keys, _BKT], "left")
    first = F.col(f"{prefix}{order}").isNull()
    return out.select(
        *df.columns,
        *[
            F.when(first, F.col(f"_carry_{c}")).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
            for c in carried
        ],
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    how: str = "sum",
    prefix: str | None = None,
    bits: int | None = DEFAULT_BITS,
) -> DataFrame:
    """Add `<prefix><value>`: the running sum or max of value over the key's rows up to and
    including this one. Rows with equal `order` are taken in an unspecified order."""
    agg = {"sum": F.sum, "max": F.max}[how]
    prefix = prefix if prefix is not None else f"{how}_"
    keys = list(keys)
    if bits is None:
        whole = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select("*", *[agg(v).over(whole).alias(f"{prefix}{v}") for v in values])
    d = _with_bucket(df, order, bits)
    w = Window.partitionBy(*keys, _BKT).orderBy(F.col(order).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    d = d.select("*", *[agg(v).over(w).alias(f"_in_{v}") for v in values])
    totals = d.groupBy(*keys, _BKT).agg(*[agg(v).alias(f"_tot_{v}") for v in values])
    wb = Window.partitionBy(*keys).orderBy(F.col(_BKT).asc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _BKT, *[agg(f"_tot_{v}").over(wb).alias(f"_off_{v}") for v in values])
    out = d.join(offsets, [*keys, _BKT], "left")

    def combine(v: str) -> Column:
        off, inner = F.col(f"_off_{v}"), F.col(f"_in_{v}")
        if how == "sum":
            return F.coalesce(off, F.lit(0)) + inner
        return F.greatest(off, inner)

    return out.select(*df.columns, *[combine(v).alias(f"{prefix}{v}") for v in values])


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    prefix: str = "cum_",
    bits: int = DEFAULT_BITS,
) -> DataFrame:
    """Add `<prefix><value>`: the sum of value over the key's rows up to and including this one."""
    return running(df, keys, order, values, "sum", prefix, bits)


def running_decayed(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    clock: str,
    values: Sequence[str],
    half_life: int,
    prefix: str = "decayed_",
    bits: int = DEFAULT_BITS,
) -> DataFrame:
    """Add `<prefix><value>`: the sum of value over the key's rows up to and including this one,
    each weighted by 2 ** -(age / half_life).

    A row's age is the difference of the two rows' `clock`, a whole number that never falls
    along `order`. Buckets end at every `_SPAN` half-lives too, so that weights relative to a
    bucket's start stay within a double. Rows over 4 spans old weigh less than the smallest
    double and are not carried.
    """
    keys = list(keys)
    span = _SPAN * int(half_life)
    d = _with_bucket(df, order, bits).withColumn("_span", F.floor(F.col(clock) / span))
    d = d.withColumn("_weight", F.pow(F.lit(2.0), (F.col(clock) - F.col("_span") * span) / half_life))
    w = Window.partitionBy(*keys, "_span", _BKT).orderBy(F.col(order).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weighted = {v: F.col(v) * F.col("_weight") for v in values}
    totals = d.groupBy(*keys, "_span", _BKT).agg(*[F.sum(x).alias(v) for v, x in weighted.items()])
    wb = Window.partitionBy(*keys, "_span").orderBy(F.col(_BKT).asc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_span", _BKT, *[F.sum(v).over(wb).alias(f"_off_{v}") for v in values])
    later = totals.select(*keys, "_span", *values, F.explode(F.sequence(F.lit(1), F.lit(4))).alias("_later"))
    aged = F.pow(F.lit(2.0), F.col("_later") * -_SPAN)
    carried = later.groupBy(*keys, (F.col("_span") + F.col("_later")).alias("_span")).agg(
        *[F.sum(F.col(v) * aged).alias(f"_old_{v}") for v in values]
    )
    d = d.select("*", *[F.sum(x).over(w).alias(f"_in_{v}") for v, x in weighted.items()])
    out = d.join(offsets, [*keys, "_span", _BKT], "left").join(carried, [*keys, "_span"], "left")

    def combine(v: str) -> Column:
        earlier = F.coalesce(F.col(f"_off_{v}"), F.lit(0.0)) + F.coalesce(F.col(f"_old_{v}"), F.lit(0.0))
        return (earlier + F.col(f"_in_{v}")) / F.col("_weight")

    return out.select(*df.columns, *[combine(v).alias(f"{prefix}{v}") for v in values])


def row_index(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    index: str = "pos",
    count: str = "key_rows",
    bits: int = DEFAULT_BITS,
    then: Sequence[str] = (),
) -> DataFrame:
    """Add `index`, the row's 0-based position within its key in (`order`, *`then`) order,
    and `count`, the key's number of rows. With no keys, positions are global."""
    keys = list(keys)
    d = _with_bucket(df, order, bits)
    w = Window.partitionBy(*keys, _BKT).orderBy(F.col(order).asc(), *[F.col(c).asc() for c in then])
    d = d.withColumn("_in", F.row_number().over(w) - F.lit(1))
    sizes = d.groupBy(*keys, _BKT).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy(F.col(_BKT).asc()).rowsBetween(Window.unboundedPreceding, -1)
    wk = Window.partitionBy(*keys)
    offsets = sizes.select(
        *keys,
        _BKT,
        F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"),
        F.sum("_n").over(wk).alias("_total"),
    )
    out = d.join(offsets, [*keys, _BKT], "left")
    return out.select(
        *df.columns,
        (F.col("_off") + F.col("_in")).cast("bigint").alias(index),
        F.col("_total").cast("bigint").alias(count),
    )
