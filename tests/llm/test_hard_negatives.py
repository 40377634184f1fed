import numpy as np
from pyspark.sql import functions as F

from bookline.llm import hard_negatives as mining
from bookline.llm.hard_negatives import hard_negatives, score_bounds

SCHEMA = "id long, label long, vector array<double>, rank string, score int"


def mined(rows, positives=5, negatives=10):
    """The definition, by scoring every anchor with every row."""
    found = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other[2])), other[0], other[1]) for other in rows if other[0] != anchor)
        for positive in [row for row in scores if row[2] == label][:positives]:
            fit = [row for row in scores if row[2] != label and 30 * -positive[0] <= 100 * -row[0] <= 90 * -positive[0]]
            found |= {(anchor, positive[1], rank, row[1], -positive[0], -row[0]) for rank, row in enumerate(fit[:negatives], 1)}
    return found


def test_negatives_equal_those_of_all_scores(spark, monkeypatch):
    # Small parts, groups and clusters, so that a few hundred rows need several of each.
    for name, value in {"PART_ROWS": 90, "GROUP_ANCHORS": 16, "WALKERS": 3, "ANCHORS_A_CENTRE": 6}.items():
        monkeypatch.setattr(mining, name, value)
    draw = np.random.default_rng(5)
    middles = draw.integers(-40, 40, (6, 5))
    rows = [(i, int(draw.integers(0, 4)), [int(x) for x in middles[i % 6] + draw.integers(-9, 9, 5)]) for i in range(400)]
    rows += [(i, i % 3, rows[10][2]) for i in range(400, 460)]  # ties
    rows += [(460, 1, [0] * 5), (2**60 + 4, 2, rows[3][2]), (-20, 3, rows[4][2]), (470, 9, [3] * 5)]
    odd = [
        (None, 1, [1.0] * 5), (500, None, [1.0] * 5), (510, 1, None), (520, 1, [1.0, None, 1.0, 1.0, 1.0]),
        (530, 1, [float("nan")] * 5), (540, 1, [float("inf")] * 5), (*rows[7][:2], [float(x) for x in rows[7][2]]),
    ]
    table = [(i, label, [float(x) for x in vector], "r", 7) for i, label, vector in rows] + [(*row, "r", 7) for row in odd]
    table = spark.createDataFrame(table, SCHEMA)
    found = [tuple(row) for row in hard_negatives(table, F.col("id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == mined(rows)
    assert hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0
    assert hard_negatives(table, F.col("id") == 1234).count() == 0


def test_bounds_hold_and_stop_the_walk_early():
    draw = np.random.default_rng(6)
    middle = draw.normal(size=16)
    anchors, rows = middle + draw.normal(size=(8, 16)) / 8, draw.normal(size=(5000, 16))
    bounds = score_bounds(anchors, rows, np.linalg.norm(rows, axis=1))
    scores = rows @ (anchors / np.linalg.norm(anchors, axis=1, keepdims=True)).T
    assert (scores.max(axis=1) <= bounds).all()
    tenth = np.sort(scores, axis=0)[-10].min()
    assert (bounds >= tenth).sum() < len(rows) / 10


def test_vectors_of_different_lengths(spark):
    rows = [(0, 1, [2.0, 1.0]), (1, 1, [3.0]), (2, 2, [1.0, 1.0, 5.0]), (3, 2, [])]
    found = hard_negatives(spark.createDataFrame([(*row, "", 0) for row in rows], SCHEMA), F.col("id") == 0)
    assert [tuple(row) for row in found.collect()] == [(0, 1, 1, 2, 6, 3)]
