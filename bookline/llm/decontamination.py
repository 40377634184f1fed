"""Find benchmark passages in documents with a Wu-Manber search over words.

The patterns are windows of consecutive words of the benchmark items. Patterns of one length are
searched together: the last two words under the search window are looked up in a shift table that
says how far the window can move before any pattern could end there. Only when that is zero are
the patterns that end in these two words compared, word by word. In text that shares nothing with
the benchmark, the search thus looks at one place in about a dozen.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookline.plans.workspace import run_dir, write_table

HITS = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, length: long>>"

# Every byte that is no ASCII letter or digit and below 0x80 becomes a space; A-Z become a-z.
_WORD_BYTES = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if chr(byte).isalnum() or byte >= 0x80 else 0x20
    for byte in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(_WORD_BYTES).split()


class PatternTables:
    """Shift tables and suffix buckets for patterns that all have the same number of words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self.items = patterns
        self.length = len(next(iter(patterns)))
        self.block = min(2, self.length)
        self.farthest = self.length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, self.length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.farthest), self.length - end)
            self.ending[pattern[-self.block :]].append(pattern)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Each occurrence of a pattern in `words`, as (start, pattern)."""
        end, shift, block, length = self.length, self.shift, self.block, self.length
        while end <= len(words):
            suffix = tuple(words[end - block : end])
            step = shift.get(suffix, self.farthest)
            if step:
                end += step
                continue
            window = tuple(words[end - length : end])
            for pattern in self.ending[suffix]:
                if window == pattern:
                    yield end - length, pattern
            end += 1


def pattern_tables(items: list[tuple[str | None, bytes | None]], window: int) -> list[PatternTables]:
    """Tables for all windows of the items' words; an item with fewer words than a window is one pattern."""
    patterns: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            patterns[length][tuple(words[start : start + length])].add(item)
    return [PatternTables(dict(of_length)) for of_length in patterns.values()]


def find_passages(text: bytes | None, tables: list[PatternTables], spans: list, items: set[str]) -> tuple:
    """One row of `HITS`; `spans` and `items` are what earlier searches of this text have found."""
    words = words_of(text)
    found, items = [(span["start"], span["length"]) for span in spans], set(items)
    for table in tables:
        for start, pattern in table.search(words):
            found.append((start, table.length))
            items |= table.items[pattern] - {None}
    merged: list[dict[str, int]] = []
    for start, length in sorted(found):
        if merged and start <= merged[-1]["start"] + merged[-1]["length"]:
            last = merged[-1]
            last["length"] = max(last["length"], start + length - last["start"])
        else:
            merged.append({"start": start, "length": length})
    return len(words), sum(span["length"] for span in merged), sorted(items), merged


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 32 << 20) -> DataFrame:
    """Add to `docs` (text, ...) the struct column `benchmark_hits` with what of `benchmark` it contains.

    The struct holds `n_words`, `n_hit` (words inside any occurrence), `items` (the item_ids that
    occur, sorted as strings) and `spans` (the hit words as runs: start and length, in words).

    `benchmark` is (item_id, text). Its texts go to the tasks in blocks of at most `block_bytes`
    (or one text, if that is longer), one search of the documents per block, so a benchmark of any
    size is searched whole. Null texts have no words, neither as documents nor as items. An item
    without an id is searched, and its words are hit, but it is not listed. Repeated rows are
    searched like others; items that share an id count as one.
    """
    empty = F.struct(
        F.lit(0).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast("array<struct<start: long, length: long>>").alias("spans"),
    )
    columns = [name for name in docs.columns if name != "benchmark_hits"]
    marked = docs.select(*columns, empty.alias("benchmark_hits"))
    folder = run_dir(docs.sparkSession, "benchmark-hits")
    searched = 0
    for block in _blocks(benchmark, block_bytes):
        if searched:  # one search at a time, so that tasks hold the tables of one block
            marked = write_table(marked, f"{folder}/{searched}")
        hits = _search(docs, block, window)
        marked = marked.select(*columns, hits(F.col("text").cast("binary"), F.col("benchmark_hits")).alias("benchmark_hits"))
        searched += 1
    if not searched:
        hits = _search(docs, [], window)
        marked = marked.select(*columns, hits(F.col("text").cast("binary"), F.col("benchmark_hits")).alias("benchmark_hits"))
    return marked


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, bytes | None]]]:
    block, held = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text IS NOT NULL")
    for item, text in rows.toLocalIterator():
        if block and held + len(text) > block_bytes:
            yield block
            block, held = [], 0
        block.append((item, bytes(text)))
        held += len(text)
    if block:
        yield block


def _search(docs: DataFrame, block: list[tuple[str | None, bytes | None]], window: int):
    sent = docs.sparkSession.sparkContext.broadcast(block)

    @F.pandas_udf(HITS)
    def hits(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        tables = pattern_tables(sent.value, window)
        for texts, before in batches:
            rows = [
                find_passages(text, tables, spans, {*items})
                for text, spans, items in zip(texts, before["spans"], before["items"], strict=True)
            ]
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])

    return hits


def is_contaminated(hits: Column) -> Column:
    """True if benchmark passages make up at least a twentieth of a document's words."""
    return (hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """`docs` without the documents that are contaminated with passages of `benchmark`."""
    marked = mark_contamination(docs, benchmark, window)
    return marked.where(~is_contaminated(F.col("benchmark_hits"))).select(docs.columns)
