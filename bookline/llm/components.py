"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from bookline.plans.workspace import run_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of `links` (a long, b long), named by its smallest node.

    Returns (node long, component long), one row per node. A link of a node with itself only
    makes the node known. Links with a null end are ignored; repeated links count once.

    Each round first hangs every node's larger neighbours under its smallest one, then does the
    same for its smaller neighbours and itself, which keeps components whole and flattens them
    into stars in a few rounds. A round is two aggregations and two joins over the links. Its
    result is written to the shared folder, so that plans stay short and survive lost executors.
    """
    folder = run_dir(links.sparkSession, "components")
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = write_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    nodes = links.where("a = b").select(F.col("a").alias("node"))
    links, seen, state, step = links.where("a > b"), None, (), 0
    while state != seen:
        seen, step = state, step + 1
        watch = Observation()
        links = write_table(_hang_smaller(_hang_larger(links)).observe(watch, *_state()), f"{folder}/{step}")
        state = tuple(watch.get.values())
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node")).union(nodes).distinct()
    roots = roots.join(members, "node", "left_anti").select("node", F.col("node").alias("component"))
    return members.union(roots)


def _state() -> list[Column]:
    """Values that change whenever the set of links does, taken while links are written."""
    hashed = F.xxhash64("a", "b")
    return [F.count("*").alias("links"), F.bit_xor(hashed).alias("one"), F.bit_xor(F.xxhash64(hashed)).alias("two")]


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours.

    Links may repeat here; `_hang_smaller` makes them distinct.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("a", F.col("least").alias("b"))).distinct()
