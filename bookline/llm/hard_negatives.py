"""Mine hard negatives: rows of other labels that score high against an anchor, but clearly below its positives.

Scores are inner products, and the best rows are found exactly without scoring all of them:

- Anchors are clustered by direction. The angle between a row and a cluster's centre, less the widest
  angle of the cluster, bounds the row's score against every anchor in it.
- For each cluster the rows are sorted by that bound once, and all its anchors share the list. An
  anchor walks down the list until the next bound lies below the last score it still needs: no later
  row can change its result.

Rows are dealt to parts and anchors to groups of clusters, both of bounded size. Each pair of part and group is one
piece of work, and the best rows of all parts are merged by rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookline.functions import is_finite
from bookline.plans.workspace import run_dir, write_table

# Rows in a part, anchors in a group, and anchors that walk a list together.
PART_ROWS, GROUP_ANCHORS, WALKERS = 1 << 16, 1 << 12, 64
# The clusters' centres are fitted on at most so many anchors; every anchor is then assigned to one.
CENTRE_SAMPLE, ANCHORS_A_CENTRE = 1 << 14, 16
# Keeps bounds above the true scores in spite of rounding.
SLACK = 1e-6


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """The hardest negatives for each anchor and positive among `rows` (id long, label long, vector array<double>).

    An anchor is a row for which `is_anchor` is true. Its positives are the `positives` other rows of
    its label with the highest scores. For each of them, the negatives are the first `negatives` rows of
    other labels that score between `low` and `high` percent of the positive's score. Equal scores are
    ordered by id. Returns (anchor_id, positive_id, rank int, negative_id, positive_score, negative_score).

    Rows with a null id, label, vector or component take no part, nor do those with a component that is
    not finite. Rows that repeat an id count once, the one with the smallest label and vector. Shorter
    vectors count as filled up with zeros. Scores are exact as long as they and their hundredfold are
    whole numbers below 2**53. A positive that scores below zero has no negatives.
    """
    folder = run_dir(rows.sparkSession, "hard-negatives")

    @F.pandas_udf("binary")
    def packed(vectors: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(vector, dtype=np.float64).tobytes() for vector in vectors], dtype=object)

    usable = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(F.forall("vector", is_finite))
    usable = usable.groupBy("id").agg(F.min(F.struct("label", "vector", is_anchor.alias("is_anchor"))).alias("row"))
    usable = usable.select("id", "row.label", packed("row.vector").alias("vector"), "row.is_anchor")
    usable = write_table(usable, f"{folder}/rows")
    anchors = usable.where("is_anchor").select(F.col("id").alias("anchor_id"), "label", "vector")
    anchors, groups = _grouped(anchors, f"{folder}/clusters")
    parts = max(-(-usable.count() // PART_ROWS), rows.sparkSession.sparkContext.defaultParallelism)
    dealt = usable.select("id", "label", "vector", (F.monotonically_increasing_id() % parts).alias("part"))

    everything = [F.col("anchor_id").alias("positive_id"), F.lit(-np.inf).alias("least"), F.lit(np.inf).alias("most")]
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = _best_of_parts(anchors.select("*", *everything), dealt, groups, parts, True, positives)
    best = best.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
    best = best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    best = write_table(best, f"{folder}/positives")

    limits = [(F.col("positive_score") * low).alias("least"), (F.col("positive_score") * high).alias("most")]
    wanted = anchors.join(best.where("positive_score >= 0"), "anchor_id").select(*anchors.columns, "positive_id", *limits)
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    mined = _best_of_parts(wanted, dealt, groups, parts, False, negatives)
    mined = mined.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
    return mined.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"),
    )


def _matrix(vectors: pd.Series | list[bytes], width: int = 0) -> np.ndarray:
    """Packed vectors as the rows of a matrix with at least `width` columns."""
    width = max(width, max(map(len, vectors), default=0) // 8)
    return np.frombuffer(b"".join(vector.ljust(8 * width, b"\0") for vector in vectors)).reshape(len(vectors), width)


def _directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors with length 1; those of length 0 stay as they are."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, lengths, out=np.zeros_like(vectors), where=lengths > 0)


def cluster_centres(vectors: np.ndarray, clusters: int, turns: int = 5) -> np.ndarray:
    """Directions around which the directions of `vectors` gather, by k-means from the first ones on."""
    directions = _directions(vectors)
    centres = directions[:clusters]
    for _ in range(turns):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        centres = _directions(sums)
    return centres


def _grouped(anchors: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Assign each anchor to a `cluster` and to one of so many groups, which hold whole clusters where these are small."""
    sample = anchors.orderBy(F.xxhash64("anchor_id"), "anchor_id").limit(CENTRE_SAMPLE).select("vector").toPandas()["vector"]
    centres = cluster_centres(_matrix(sample), -(-len(sample) // ANCHORS_A_CENTRE)) if len(sample) else np.zeros((1, 0))

    @F.pandas_udf("long")
    def cluster(vectors: pd.Series) -> pd.Series:
        found = _matrix(vectors, centres.shape[1])
        return pd.Series((found[:, : centres.shape[1]] @ centres.T).argmax(axis=1))

    anchors = write_table(anchors.withColumn("cluster", cluster("vector")), path)
    # One row per centre: a cluster takes the groups that its anchors fill, counted over all clusters.
    before, shares = 0, []
    for number, size in sorted(anchors.groupBy("cluster").count().collect()):
        start, before = before // GROUP_ANCHORS, before + size
        shares.append((number, start, (before - 1) // GROUP_ANCHORS - start + 1))
    shares = anchors.sparkSession.createDataFrame(shares, "cluster long, start long, groups long")
    group = F.col("start") + F.pmod(F.xxhash64("anchor_id"), "groups")
    grouped = anchors.join(F.broadcast(shares), "cluster").withColumn("group", group).drop("start", "groups")
    return grouped, before // GROUP_ANCHORS + 1


def _best_of_parts(wanted: DataFrame, rows: DataFrame, groups: int, parts: int, same_label: bool, count: int) -> DataFrame:
    """For each row of `wanted`, the best `count` rows of every part: (anchor_id, positive_id, id, score double)."""

    def search(wanted: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted) or not len(rows):
            return pd.DataFrame(columns=["anchor_id", "positive_id", "id", "score"])
        return pd.concat(best_rows(wanted, rows, same_label, count))

    cell = (F.col("part") * groups + F.col("group")).alias("cell")
    wanted = wanted.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(cell, *wanted.columns)
    rows = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select(cell, "id", "label", "vector")
    pairs = wanted.groupBy("cell").cogroup(rows.groupBy("cell"))
    return pairs.applyInPandas(search, "anchor_id long, positive_id long, id long, score double")


def best_rows(wanted: pd.DataFrame, rows: pd.DataFrame, same_label: bool, count: int) -> Iterator[pd.DataFrame]:
    """The best `count` rows for each row of `wanted`, cluster by cluster."""
    matrix = _matrix(rows["vector"], max(map(len, wanted["vector"])) // 8)
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    lengths = np.linalg.norm(matrix, axis=1)
    for _, members in wanted.groupby("cluster"):
        anchors, which = np.unique(members["anchor_id"], return_inverse=True)
        vectors = np.empty((len(anchors), matrix.shape[1]))
        vectors[which] = _matrix(members["vector"], matrix.shape[1])
        bounds = score_bounds(vectors, matrix, lengths)
        order = np.argsort(-bounds, kind="stable")
        shared = (ids[order], labels[order], matrix[order], bounds[order])
        for start in range(0, len(anchors), WALKERS):
            walkers = members[(which >= start) & (which < start + WALKERS)]
            places = which[(which >= start) & (which < start + WALKERS)] - start
            yield _walk(walkers, places, vectors[start : start + WALKERS], *shared, same_label, count)


def score_bounds(anchors: np.ndarray, matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each row of `matrix`, the highest score that any of `anchors` could give it, if that had length 1."""
    directions = _directions(anchors)
    centre = _directions(directions.sum(axis=0, keepdims=True))[0]
    widest = min((directions[directions.any(axis=1)] @ centre).min(initial=1.0), 1.0)
    near = np.clip(np.divide(matrix @ centre, lengths, out=np.ones_like(lengths), where=lengths > 0), -1, 1)
    # The cosine of the difference of both angles.
    apart = near * widest + np.sqrt((1 - near**2) * (1 - widest**2))
    return lengths * (np.where(near >= widest, 1.0, apart) + SLACK)


def _walk(wanted: pd.DataFrame, places: np.ndarray, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray,
          matrix: np.ndarray, bounds: np.ndarray, same_label: bool, count: int) -> pd.DataFrame:
    """Let anchors go down their cluster's list of rows, in steps of growing length, until their results are certain."""
    scores = np.empty((len(vectors), len(matrix)))
    lengths = np.linalg.norm(vectors, axis=1)
    walking = [*zip(places.tolist(), *(wanted[name].tolist() for name in ("anchor_id", "positive_id", "label", "least", "most")), strict=True)]
    found, done, step = [], 0, 1024
    while walking:
        end = min(done + step, len(matrix))
        scores[:, done:end] = vectors @ matrix[done:end].T
        still = []
        for walker in walking:
            place, anchor, positive, label, least, most = walker
            own = scores[place, :end]
            fit = ((labels[:end] == label) == same_label) & (ids[:end] != anchor) & (100 * own >= least) & (100 * own <= most)
            fit = np.flatnonzero(fit)
            last = np.partition(own[fit], -count)[-count] if len(fit) >= count else least / 100
            if end < len(matrix) and bounds[end] * lengths[place] >= last:
                still.append(walker)
                continue
            fit = fit[own[fit] >= last] if len(fit) >= count else fit
            fit = fit[np.lexsort((ids[fit], -own[fit]))[:count]]
            found.append((np.full(len(fit), anchor), np.full(len(fit), positive), ids[fit], own[fit]))
        walking, done, step = still, end, 2 * step
    columns = [np.concatenate(column) for column in zip(*found, strict=True)]
    return pd.DataFrame(dict(zip(("anchor_id", "positive_id", "id", "score"), columns, strict=True)))
