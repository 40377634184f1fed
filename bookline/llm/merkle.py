"""Prove that rows belong to a dataset, with hash trees whose levels are kept as strings.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last tree.
Three neighbours at a time are hashed together until one node is left. The nodes of a tree are dealt
to aligned blocks of 3**6, and a block keeps each of its levels as one string of hexadecimal digests:

- a parent is the hash of a substring of fixed width, three digests long;
- a node's siblings are the substrings on both sides of it within that width;
- the last nodes of the blocks are the nodes of the next round, until every tree is one block.

So no task holds more than a block, whatever a group's size. A proof is the list of a row's siblings
up to the root: with it, anyone can fold the row's own digest into the root and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookline.plans.workspace import run_dir, write_table

RUN = 3
LEVELS = 6
BLOCK = RUN**LEVELS
DIGEST = 64


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row in hexadecimal: each value with its length in bytes before it, or `-` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a row of this digest would give with the siblings of `proof`."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the row up to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def prove_rows(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Add `subroot`, `root` and `proof` to `rows`, whose column `digest` holds the digests of the leaves.

    Leaves are ordered by `order` within their group, and the groups' roots by `group`; nulls come
    first, and a null group is a group. Rows that agree in both are ordered by their digests, so the
    root does not depend on how rows are stored. The proof is an array of (before, after), the digests
    on both sides of the row's node on each level. An empty table has no rows to prove. Columns of the
    three new names are replaced; columns must be of types that can be sorted.
    """
    folder = run_dir(rows.sparkSession, "merkle")
    carried = [name for name in rows.columns if name not in ("subroot", "root", "proof")]
    leaves = rows.select(
        F.col(group).alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*carried).alias("row")
    )
    grown = _grown(_numbered(leaves, f"{folder}/leaves"), f"{folder}/rows")
    subroots = grown[-1].select(
        F.lit(0).alias("tree"), F.col("tree").alias("order"), F.col("top").alias("digest"),
        F.struct("tree", F.col("top").alias("subroot")).alias("row"),
    )
    above = _grown(_numbered(subroots, f"{folder}/subroots"), f"{folder}/groups")
    nothing = F.array().cast("array<struct<before: string, after: string>>")
    root = above[-1].select("tree", "block", F.struct(F.col("top").alias("root")).alias("roots"), nothing.alias("proof"))
    groups = _proved(above, root).select(
        "row.tree", F.lit(0).cast("long").alias("block"), F.struct("row.subroot", "roots.root").alias("roots"), "proof"
    )
    return _proved(grown, groups).select("row.*", "roots.*", "proof")


def _numbered(nodes: DataFrame, path: str) -> DataFrame:
    """Number the nodes (tree, order, digest, row) of each tree: adds `place`, from 0, and the tree's `size`.

    The trees get numbers too, which sort like their names did. Rows are sorted over all partitions
    first; then each partition's share of each tree is counted, so a large tree needs no single task.
    """
    order = ["tree", "order", "digest"]
    dealt = nodes.repartitionByRange(*order).sortWithinPartitions(*order).drop("order")
    dealt = dealt.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    dealt = write_table(dealt, path)
    shares = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("nodes"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(
        F.col("tree").alias("name"), F.col("part").alias("share"), "first",
        F.coalesce(F.sum("nodes").over(earlier), F.lit(0)).alias("before"),
        F.sum("nodes").over(tree).alias("size"), F.min("first").over(tree).alias("number"),
    )
    joined = dealt.join(shares, (F.col("part") == F.col("share")) & F.col("tree").eqNullSafe(F.col("name")))
    return joined.select(
        F.col("number").alias("tree"), "size", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "digest", "row"
    )


def _grown(nodes: DataFrame, path: str) -> list[DataFrame]:
    """The blocks of all rounds: first those of `nodes`, at last one block per tree."""
    rounds: list[DataFrame] = []
    while True:
        blocks = write_table(_blocks(nodes), f"{path}/{len(rounds)}")
        rounds.append(blocks)
        if not blocks.where(F.col("size") > BLOCK).head(1):
            return rounds
        nodes = blocks.select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), F.col("top").alias("digest"),
            F.struct("tree", "block").alias("row"),
        )


def _blocks(nodes: DataFrame) -> DataFrame:
    """The rows of each block in order, its levels as strings, and its last node.

    A level is missing where the tree has ended below it.
    """
    block = F.floor(F.col("place") / BLOCK).alias("block")
    blocks = nodes.groupBy("tree", "size", block).agg(F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))
    blocks = blocks.select("*", F.array_join("nodes.digest", "").alias("level0"))
    for n in range(LEVELS):
        below = F.col(f"level{n}")
        runs = F.sequence(F.lit(0), ((F.length(below) - 1) / (RUN * DIGEST)).cast("int"))
        parents = F.transform(runs, lambda run: F.sha2(F.substring(below, run * (RUN * DIGEST) + 1, RUN * DIGEST), 256))
        blocks = blocks.withColumn(f"level{n + 1}", F.when(F.col("size") > RUN**n, F.array_join(parents, "")))
    top = F.coalesce(*[F.col(f"level{n}") for n in range(LEVELS, -1, -1)])
    return blocks.select("tree", "size", "block", F.col("nodes.row").alias("rows"), *[f"level{n}" for n in range(LEVELS + 1)], top.alias("top"))


def _proved(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the first round (row, roots, proof), given those of the last blocks (tree, block, roots, proof)."""
    proved = above
    for n, blocks in reversed([*enumerate(rounds)]):
        levels = F.size(F.array_compact(F.array(*[F.col(f"level{n}") for n in range(1, LEVELS + 1)])))
        joined = blocks.join(proved, ["tree", "block"]).withColumn("levels", levels)
        nodes = joined.select("tree", "levels", "roots", "proof", *[f"level{n}" for n in range(LEVELS)], F.posexplode("rows").alias("at", "row"))
        inside = F.slice(F.array(*[_siblings(n) for n in range(LEVELS)]), F.lit(1), F.col("levels"))
        proved = nodes.select("row", "roots", F.concat(inside, "proof").alias("proof"))
        if n:
            proved = proved.select("row.*", "roots", "proof")
    return proved


def _siblings(n: int) -> Column:
    """What stands before and after the ancestor of row `at` of a block in its run on level `n`."""
    node = F.floor(F.col("at") / RUN**n).cast("int")
    left = node % RUN
    level = F.col(f"level{n}")
    return F.struct(
        F.substring(level, (node - left) * DIGEST + 1, left * DIGEST).alias("before"),
        F.substring(level, (node + 1) * DIGEST + 1, (RUN - 1 - left) * DIGEST).alias("after"),
    )
