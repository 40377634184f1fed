"""Compare the rows that share a key, without making all pairs of them.

`link_within_groups` reads sorted groups in mapInPandas. A comparison gives links that connect the
same rows as all close pairs would, so a group never yields more links than it has rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookline.plans.workspace import run_dir, write_table

Compare = Callable[..., Iterable[tuple[int, int]]]


def link_within_groups(keyed: DataFrame, compare: Compare, group_rows: int = 2048, batch_rows: int = 0) -> DataFrame:
    """Links (a long, b long) between the nodes of `keyed` (key long, node long, further columns).

    `compare` gets the columns of one group after the key, as arrays, and yields pairs of positions.
    A group of more than `group_rows` rows is not compared at once: it is written in chunks, and
    each pair of chunks becomes a group of its own, so no task holds more than two chunks.

    With `batch_rows`, `compare` gets whole groups of about so many rows in all at once, for work that
    pays only on long arrays. The number of each row's group then comes ahead of the columns.
    """
    folder = run_dir(keyed.sparkSession, "links")
    found = write_table(_compared(keyed, compare, group_rows, batch_rows), f"{folder}/groups")
    links = found.where("chunk < 0").select("a", "b")

    values = keyed.columns[2:]
    aside = found.where("chunk >= 0").select(F.col("a").alias("key"), F.col("b").alias("node"), *values, "chunk")
    chunks = aside.groupBy("key").agg(F.max("chunk").cast("int").alias("last"))
    other = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other")
    cells = aside.join(chunks, "key").select("key", "node", *values, "chunk", other)
    cell = F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("key")
    return links.union(_compared(cells.select(cell, "node", *values), compare, None, batch_rows).select("a", "b"))


def _compared(keyed: DataFrame, compare: Compare, most: int | None, batch_rows: int) -> DataFrame:
    """Links (a, b, chunk -1) of whole groups, and the rows (key, node, chunk, ...) of groups set aside."""
    values = keyed.columns[2:]
    kinds = "".join(f", {name} {kind}" for name, kind in keyed.dtypes[2:])
    columns = ["a", "b", "chunk", *values]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        waiting: list[list[np.ndarray]] = []
        nothing = (None,) * len(values)

        def compare_waiting() -> None:
            sizes = [len(group[0]) for group in waiting]
            if waiting:
                group = [np.concatenate(parts) for parts in zip(*waiting, strict=True)] if len(waiting) > 1 else waiting[0]
                numbers = [np.repeat(np.arange(len(sizes)), sizes)] if batch_rows else []
                rows.extend((int(group[0][i]), int(group[0][j]), -1, *nothing) for i, j in compare(*numbers, *group))
            waiting.clear()

        rows_waiting = 0
        for key, group, chunk in sorted_groups(batches, most):
            if chunk < 0:
                waiting.append(group)
                rows_waiting += len(group[0])
                if rows_waiting >= batch_rows:
                    compare_waiting()
                    rows_waiting = 0
            else:
                rows += [(key, int(node), chunk, *rest) for node, *rest in zip(*group, strict=True)]
            if len(rows) >= 5_000:
                yield pd.DataFrame(rows, columns=columns)
                rows.clear()
        compare_waiting()
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    dealt = keyed.repartition("key").sortWithinPartitions("key")
    return dealt.mapInPandas(links, f"a long, b long, chunk long{kinds}")


def sorted_groups(batches: Iterator[pd.DataFrame], most: int | None) -> Iterator[tuple[int, list[np.ndarray], int]]:
    """The groups of batches sorted by their first column, as (key, other columns, -1); lone rows are left out.

    A group of more than `most` rows comes in chunks of at most that size, numbered from 0.
    """
    key, held, chunk = None, [], 0

    def rest() -> Iterator[tuple[int, list[np.ndarray], int]]:
        if held and (chunk or len(held[0]) > 1):
            yield key, held, chunk if chunk else -1

    for batch in batches:
        keys, *columns = (batch[name].to_numpy() for name in batch.columns)
        if not len(keys):
            continue
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        ends = np.append(starts[1:], len(keys))
        # Groups at the edges of a batch may go on in the next one.
        wanted = ends - starts > 1
        wanted[0] = wanted[-1] = True
        for start, end in zip(starts[wanted].tolist(), ends[wanted].tolist(), strict=True):
            part = [column[start:end] for column in columns]
            if keys[start] == key:
                held = [np.concatenate(both) for both in zip(held, part, strict=True)]
            else:
                yield from rest()
                key, held, chunk = int(keys[start]), part, 0
            while most and len(held[0]) > most:
                yield key, [column[:most] for column in held], chunk
                held, chunk = [column[most:] for column in held], chunk + 1
    yield from rest()
