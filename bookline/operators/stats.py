"""Exact order statistics of a column, computed in a distributed way.

`nearest_rank` finds the value of rank ceil(q * n) among the distinct values of
a column without sorting the column on one task: values are positioned with the
bucketed `row_index`, and only the one chosen value reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookline.operators.sequence import row_index


def nearest_rank(df: DataFrame, col: str, quantiles: Sequence[float], bits: int = 20) -> list:
    """Values of nearest rank ceil(q * n) (at least 1) among the n distinct non-null values of `col`.

    Returns one value per quantile, or Nones when the column has no value. The lower
    median is `quantiles=[0.5]`.
    """
    values = df.select(F.col(col).cast("bigint").alias("v")).filter(F.col("v").isNotNull()).distinct()
    ranked = row_index(values, [], "v", index="i", count="n", bits=bits)
    wanted = [
        F.greatest(F.ceil(F.col("n") * F.lit(float(q))), F.lit(1)) - F.lit(1) for q in quantiles
    ]
    picked = (
        ranked.select("v", "i", *[w.alias(f"k{j}") for j, w in enumerate(wanted)])
        .filter(F.greatest(*[F.col("i") == F.col(f"k{j}") for j in range(len(quantiles))], F.lit(False)))
        .select("v", *[f"k{j}" for j in range(len(quantiles))], "i")
        .collect()
    )
    out = []
    for j in range(len(quantiles)):
        match = [r.v for r in picked if r.i == r[f"k{j}"]]
        out.append(match[0] if match else None)
    return out
