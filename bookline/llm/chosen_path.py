"""Find near-duplicate documents by the Jaccard similarity of their word shingles, with a chosen-path join.

1. Each document becomes the set of its shingles' hashes, and equal sets become one. A sketch keeps the
   smallest value of each set under many hash functions; two sets agree in a place of their sketches
   with a probability that is their similarity.
2. Independent trees branch the sets. A node of a tree chooses one or two places at random, and its sets
   go on to one child for each value that they have there. The number of places is 1.25 on average, one
   divided by the least similarity, so a similar pair is expected to stay together on some path, however
   deep it goes. Nodes that are small enough are compared exhaustively, by sketches. So are those that
   got most of their parent's sets: these are mostly near copies, which branching would not part.
3. Ten trees miss a pair at the similarity limit about once in a million if they branch twice, and once
   in ten thousand if they branch four times.
4. What sketches call similar makes families. Within a family the full sets are compared, so that only
   true links count, and all links within a family are found.

Groups of thousands of near copies are split: see `linked_groups`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookline.llm.components import connected_components
from bookline.llm.groups import link_within_groups
from bookline.plans.workspace import run_dir, write_table

TREES, DEPTH = 10, 4
PLACES = 128
# Sets in a node that is not branched further, and in a part of a group that is compared as one.
SMALL_NODE, PART = 256, 512

_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, PLACES).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes | None, length: int) -> np.ndarray:
    """The sorted hashes of a UTF-8 text's distinct shingles of `length` words, ASCII letters lower-cased.

    A text of fewer words is one shingle, a text without words has none.
    """
    words = (text or b"").lower().split()  # for bytes: ASCII letters, ASCII white space
    length = min(length, len(words))
    if not length:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    count = len(words) - length + 1
    joined = np.full(count, length, dtype=np.uint64)
    for start in range(length):
        joined = _mixed(joined + hashes[start : start + count])
    return np.unique(joined)


def sketch(values: np.ndarray) -> np.ndarray:
    """For each hash function, the upper half of the smallest hash of a set that is not empty."""
    least = np.full(PLACES, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(values), 4096):
        least = np.minimum(least, (values[start : start + 4096, None] * _FACTORS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def linked_sketches(sketches: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Links that connect the sketches which may belong to sets of this similarity.

    Those agree in four standard deviations less than the expected number of places, or more.
    """
    values = np.frombuffer(b"".join(sketches), dtype=np.uint32).reshape(len(sketches), PLACES)
    places = PLACES * similarity - 4 * np.sqrt(PLACES * similarity * (1 - similarity))
    return _spanning(len(values), lambda one, others: (values[others] == values[one]).sum(axis=1) >= places)


def linked_sets(sets: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Links that connect the sets which are connected by pairs of this Jaccard similarity."""
    values = [np.frombuffer(packed, dtype=np.uint64) for packed in sets]
    sizes = np.fromiter(map(len, values), dtype=np.int64, count=len(values))

    def similar(one: int, others: np.ndarray) -> np.ndarray:
        found = np.zeros(len(others), dtype=bool)
        # Sets of too different sizes cannot be similar.
        ratio = np.minimum(sizes[others], sizes[one]) >= similarity * np.maximum(sizes[others], sizes[one]) - 1e-9
        near = np.flatnonzero(ratio)
        if len(near):
            joined = np.concatenate([values[other] for other in others[near]])
            place = np.minimum(np.searchsorted(values[one], joined), sizes[one] - 1)
            ends = np.cumsum(sizes[others[near]])
            shared = np.add.reduceat(values[one][place] == joined, ends - sizes[others[near]], dtype=np.int64)
            found[near] = shared >= similarity * (sizes[one] + sizes[others[near]] - shared) - 1e-9
        return found

    return _spanning(len(values), similar)


def _spanning(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Positions (member, first of its component) among `count`, given who of others is similar to one."""
    unseen = np.arange(count)
    while len(unseen) > 1:
        root, unseen = int(unseen[0]), unseen[1:]
        reached = [root]
        while reached and len(unseen):
            near = similar(reached.pop(), unseen)
            new = unseen[near].tolist()
            unseen = unseen[~near]
            reached += new
            yield from ((member, root) for member in new)


def linked_groups(grouped: DataFrame, compare: Callable, folder: str) -> DataFrame:
    """Links (a, b) between the nodes that share a key in `grouped` (key, node, size, pivot, value).

    `size` is the number of rows with the key, `pivot` the smallest node among them, and `compare` gives
    links between positions in an array of values. Groups of more than `PART` rows are dealt to parts,
    with the pivot in each, which links most near copies at once. Only the others are then compared with
    the whole group, part by part. So work grows with a group of near copies, not with its square.
    """

    def from_smallest(nodes: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, int]]:
        order = np.argsort(nodes)
        return ((order[member], order[first]) for member, first in compare(values[order]))

    def part_of(parts: Column) -> Column:
        return F.pmod(F.xxhash64("node"), parts)

    def every(parts: Column) -> Column:
        return F.sequence(F.lit(0).cast("long"), parts - 1)

    parts = F.ceil(F.col("size") / PART)
    part = F.explode(F.when(F.col("node") == F.col("pivot"), every(parts)).otherwise(F.array(part_of(parts)))).alias("part")
    dealt = grouped.select("key", part, "node", "value").select(F.xxhash64("key", "part").alias("key"), "node", "value")
    links = write_table(link_within_groups(dealt, from_smallest, 2 * PART), f"{folder}/parts")

    large = grouped.where(F.col("size") > PART)
    if not large.head(1):
        return links
    tied = links.select(F.col("a").alias("node"), F.col("b").alias("pivot"))
    others = write_table(large.where("node != pivot").join(tied, ["node", "pivot"], "left_anti"), f"{folder}/others")
    counts = others.groupBy("key").agg(F.ceil(F.count("*") / PART).alias("others"))
    whole = large.join(counts, "key").select("key", "node", "value", part_of(parts).alias("part"), F.explode(every(F.col("others"))).alias("other"))
    rest = others.join(counts, "key").select("key", "node", "value", F.explode(every(parts)).alias("part"), part_of(F.col("others")).alias("other"))
    cells = whole.union(rest).select(F.xxhash64("key", "part", "other").alias("key"), "node", "value")
    return links.union(link_within_groups(cells, from_smallest, 4 * PART))


def _with_sizes(keyed: DataFrame) -> DataFrame:
    """Rows (key, node, ...) that share their key with others, with the group's size and smallest node."""
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size"), F.min("node").alias("pivot")).where("size > 1")
    return keyed.join(sizes, "key")


def _branches(rows: DataFrame, trees: int) -> DataFrame:
    """The children (key, node, above) that rows (path, node, sketch, size) go to; those of `trees` roots if that is not 0.

    `above` is the number of sets in the parent, which for roots counts as endless.
    """

    def children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            sketches = np.frombuffer(b"".join(batch["sketch"]), dtype=np.uint32).reshape(len(batch), PLACES)
            for root in range(max(trees, 1)):
                paths = np.full(len(batch), root, dtype=np.uint64) if trees else batch["path"].to_numpy().view(np.uint64)
                choice = _mixed(paths + np.uint64(1))
                for turn in range(2):
                    going = np.flatnonzero((choice >> np.uint64(60)) % np.uint64(4) == 0) if turn else np.arange(len(batch))
                    place = (choice[going] >> np.uint64(20 * turn)) % np.uint64(PLACES)
                    value = sketches[going, place.astype(np.int64)].astype(np.uint64)
                    keys = _mixed(choice[going] ^ _mixed(value << np.uint64(8) | place))
                    above = np.full(len(going), 2**62) if trees else batch["size"].to_numpy()[going]
                    yield pd.DataFrame({"key": keys.view(np.int64), "node": nodes[going], "above": above})

    return rows.mapInPandas(children, "key long, node long, above long")


def _leaves(sketches: DataFrame, folder: str) -> DataFrame:
    """The nodes at which the trees end: rows (key, node, size, pivot)."""
    leaves, keyed, ended = [], _branches(sketches, TREES), (F.col("size") <= SMALL_NODE) | (2 * F.col("size") > F.col("above"))
    for depth in range(1, DEPTH + 1):
        nodes = write_table(_with_sizes(keyed), f"{folder}/{depth}")
        leaves.append(nodes.where(ended | F.lit(depth == DEPTH)).drop("above"))
        large = nodes.where(~ended).select(F.col("key").alias("path"), "node", "size")
        if depth == DEPTH or not large.head(1):
            return reduce(DataFrame.union, leaves)
        keyed = _branches(large.join(sketches, "node"), 0)


def similar_documents(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group the documents (doc_id, text) that are linked by similar shingle sets, directly or through others.

    Returns (doc_id, n_shingles long, component_id), one row per row of `docs`; the component is named by
    its smallest doc_id. Documents without words, or with a null text, are linked with nothing. Rows
    without an id take no part, and their component_id is null. Other columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "chosen-path")
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    @F.pandas_udf("node long, n_shingles long, sketch binary")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            values = shingles(text, shingle_words)
            some = len(values) > 0
            node = xxhash.xxh3_64_intdigest(values.tobytes())
            rows.append((np.uint64(node).astype(np.int64), len(values), sketch(values).tobytes() if some else None))
        return pd.DataFrame(rows, columns=["node", "n_shingles", "sketch"])

    sets = write_table(docs.select("doc_id", sketched("text").alias("set")).select("doc_id", "set.*"), f"{folder}/sets")
    known = sets.where("doc_id IS NOT NULL AND sketch IS NOT NULL")
    distinct = known.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("sketch").alias("sketch"))
    distinct = write_table(distinct, f"{folder}/distinct")

    sketches = distinct.select("node", "sketch")
    leaves = _leaves(sketches, f"{folder}/nodes").join(sketches, "node").select("key", "node", "size", "pivot", F.col("sketch").alias("value"))
    links = linked_groups(leaves, lambda values: linked_sketches(values, similarity), f"{folder}/candidates")
    families = connected_components(links).withColumnRenamed("component", "key")

    @F.pandas_udf("node long, value binary")
    def full(texts: pd.Series) -> pd.DataFrame:
        packed = [shingles(text, shingle_words).tobytes() for text in texts]
        nodes = np.array([xxhash.xxh3_64_intdigest(values) for values in packed], dtype=np.uint64)
        return pd.DataFrame({"node": nodes.view(np.int64), "value": packed})

    members = _with_sizes(families).join(distinct.select("node", "first_id"), "node")
    members = docs.join(members.withColumnRenamed("first_id", "doc_id"), "doc_id").withColumn("set", full("text"))
    # Rows that repeat a doc_id may hold another text.
    members = members.where("set.node = node").select("key", "node", "size", "pivot", "set.value").dropDuplicates(["node"])
    members = write_table(members, f"{folder}/members")
    links = linked_groups(members, lambda values: linked_sets(values, similarity), f"{folder}/links")

    # Documents that are alone in their set and component keep their own id.
    linked = distinct.join(connected_components(links), "node", "left").where("copies > 1 OR component IS NOT NULL")
    linked = linked.select("node", "first_id", F.coalesce("component", "node").alias("component"))
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(names, "component").select("node", "component_id")
    found = sets.withColumn("node", F.when(F.col("sketch").isNotNull() & F.col("doc_id").isNotNull(), F.col("node")))
    return found.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
