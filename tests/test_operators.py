"""The distributed building blocks against brute force on small random inputs."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from bookline.operators.intervals import first_covering, interval_blocks, stab
from bookline.operators.sequence import neighbor, row_index, running
from bookline.operators.stats import nearest_rank


def test_interval_index_matches_brute_force(spark):
    rng = random.Random(5)
    positions = {"A": 300, "B": 37, "C": 1}
    intervals, points = [], []
    for key, n in positions.items():
        for i in range(60):
            lo = rng.randrange(n)
            hi = rng.randint(lo, n)
            intervals.append((key, lo, hi, float(rng.randint(0, 50)), i))
        points += [(key, p, n) for p in range(n)]
    iv = spark.createDataFrame(intervals, "k string, lo bigint, hi bigint, v double, id int")
    pts = spark.createDataFrame(points, "k string, pos bigint, n bigint")
    blocks = interval_blocks(iv, "lo", "hi").groupBy("k", "level", "node").agg(
        F.min(F.struct("v", "id")).alias("best"), F.count(F.lit(1)).alias("cnt")
    )
    hits = stab(pts, blocks, ["k"], "pos", "n", fine_bits=3)
    got = hits.groupBy("k", "pos").agg(
        F.min(F.when(F.col("at_pos"), F.col("best"))).alias("after"),
        F.min(F.when(F.col("at_prev"), F.col("best"))).alias("before"),
        F.sum(F.when(F.col("at_pos"), F.col("cnt"))).alias("count"),
    ).collect()
    for r in got:
        def brute(p):
            live = [(v, i) for k, lo, hi, v, i in intervals if k == r.k and lo <= p < hi]
            return min(live) if live else None
        after = brute(r.pos)
        assert (tuple(r.after) if r.after else None) == after
        before = brute(r.pos - 1) if r.pos >= 1 else None
        assert (tuple(r.before) if r.before else None) == before
        assert (r["count"] or 0) == sum(1 for k, lo, hi, _, _ in intervals if k == r.k and lo <= r.pos < hi)
    assert len(got) == sum(positions.values())


def _frame(spark):
    rng = random.Random(9)
    rows = []
    for key in ["hot", "cold", "x"]:
        n = 500 if key == "hot" else 20
        orders = rng.sample(range(100_000), n)
        rows += [(key, o, float(rng.randint(-5, 5))) for o in orders]
    return rows, spark.createDataFrame(rows, "k string, o bigint, v double")


def test_bucketed_windows_match_pandas(spark):
    rows, df = _frame(spark)
    pdf = pd.DataFrame(rows, columns=["k", "o", "v"]).sort_values(["k", "o"])
    pdf["prev_v"] = pdf.groupby("k")["v"].shift(1)
    pdf["next_o"] = pdf.groupby("k")["o"].shift(-1)
    pdf["cum_v"] = pdf.groupby("k")["v"].cumsum()
    pdf["max_v"] = pdf.groupby("k")["v"].cummax()
    pdf["pos"] = pdf.groupby("k").cumcount()
    # Small buckets force many bucket edges and empty buckets.
    got = neighbor(df, ["k"], "o", ["v"], "prev", prefix="prev_", bits=6)
    got = neighbor(got, ["k"], "o", [], "next", prefix="next_", bits=5)
    got = running(got, ["k"], "o", ["v"], "sum", prefix="cum_", bits=7)
    got = running(got, ["k"], "o", ["v"], "max", prefix="max_", bits=4)
    got = row_index(got, ["k"], "o", index="pos", count="n", bits=6).toPandas().sort_values(["k", "o"])
    for col in ["prev_v", "next_o", "cum_v", "max_v", "pos"]:
        a = got[col].astype("float").fillna(-999).tolist()
        b = pdf[col].astype("float").fillna(-999).tolist()
        assert a == b, col
    assert (got.groupby("k")["n"].first() == pdf.groupby("k").size()).all()


def test_neighbors_in_other_buckets_are_sought_for_wide_keys_only(spark):
    rng = random.Random(4)
    rows = [(key, o) for key, most in (("wide", 2000), ("narrow", 64)) for o in rng.sample(range(most), 30)]
    df = spark.createDataFrame(rows, "k string, o bigint")
    for direction in ("prev", "next"):
        found = neighbor(df, ["k"], "o", [], direction, prefix="p_", bits=6, spread=F.col("k") == "wide")
        assert sorted(found.collect(), key=str) == sorted(neighbor(df, ["k"], "o", [], direction, prefix="p_").collect(), key=str)


def test_nearest_rank(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1, 9, 9, 3, 7, 1, 2]], "seq_num bigint")
    # distinct: 1 2 3 5 7 9 -> n = 6
    assert nearest_rank(df, "seq_num", [0.5, 0.25, 0.75, 1.0], bits=1) == [3, 2, 7, 9]


def test_first_covering_interval_matches_brute_force():
    rng = np.random.default_rng(5)
    for places in (1, 2, 9, 40):
        starts = rng.integers(0, places + 3, 30)
        ends = starts + rng.integers(0, places + 3, 30)
        expected = [next((i for i, (a, b) in enumerate(zip(starts, ends)) if a <= p < b), 30) for p in range(places)]
        assert first_covering(starts, ends, places).tolist() == expected
    assert first_covering(starts[:0], ends[:0], 2).tolist() == [0, 0]
