"""Find near-duplicate documents by the distance of their SimHash fingerprints.

Two documents are linked when their fingerprints differ in at most `max_bits` of 64 bits.
To find the links without comparing everything, fingerprints are sent to anchor points:

- Differences are spread over the two halves of a fingerprint, so one half differs in at most
  half of `max_bits`. Each half is searched by itself.
- The anchors of a half are the words of a Hamming code over 31 of its bits, with the last bit
  free. Every 32-bit value lies within 1 bit of an anchor: the covering radius.
- A fingerprint is copied to every anchor within the covering radius of some value at most
  `reach` bits from it, `reach` being half of the half's distance. Two halves that differ in at
  most twice `reach` bits have a value in their middle, and so meet at that value's anchor.

With 4 bits, a fingerprint goes to about 17 of 2**27 anchors in each half. Only distinct
fingerprints take part, so large groups of copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookline.llm.components import connected_components
from bookline.llm.fingerprints import majority_bits, spanning_links
from bookline.llm.groups import link_within_groups
from bookline.plans.workspace import run_dir, write_table

HASH_SEED = 42


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text's word shingles; ASCII letters are lower-cased. 0 without words."""
    words = (text or b"").lower().split()  # for bytes: ASCII letters, ASCII white space
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = [xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in map(b" ".join, shingles)]
    return majority_bits(np.array(hashes, dtype=np.uint64))


def nearest_anchor(halves: np.ndarray) -> np.ndarray:
    """The anchor within 1 bit of each 32-bit value.

    Bits 0 to 30 stand for the numbers 1 to 31. A word of the Hamming code is one whose set
    bits' numbers have the exclusive-or 0; otherwise that is the number of the bit to flip.
    """
    number = np.zeros_like(halves)
    for bit in range(31):
        number ^= ((halves >> np.uint64(bit)) & np.uint64(1)) * np.uint64(bit + 1)
    flip = np.where(number > 0, np.uint64(1) << (np.maximum(number, np.uint64(1)) - np.uint64(1)), np.uint64(0))
    return halves ^ flip


def anchors_of(halves: np.ndarray, reach: int) -> np.ndarray:
    """Per 32-bit value, a row of the anchors it is copied to; some occur more than once."""
    flips = [sum(1 << bit for bit in bits) for n in range(reach + 1) for bits in combinations(range(32), n)]
    return nearest_anchor(halves[:, None] ^ np.array(flips, dtype=np.uint64)[None, :])


def _anchored(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Copy each fingerprint to its anchors: (key long, node long), the node being the fingerprint."""
    reach = -(-(max_bits // 2) // 2)

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for half in range(2):
                keys = anchors_of((prints >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF), reach)
                keys.sort(axis=1)
                first = np.ones(keys.shape, dtype=bool)
                first[:, 1:] = keys[:, 1:] != keys[:, :-1]
                yield pd.DataFrame({
                    "key": (keys[first] | np.uint64(half << 32)).view(np.int64),
                    "node": np.repeat(prints, first.sum(axis=1)).view(np.int64),
                })

    return fingerprints.mapInPandas(copy, "key long, node long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group the documents (doc_id, text) whose fingerprints are linked, directly or through others.

    Returns (doc_id, fingerprint long, component_id), one row per row of `docs`. The component is
    named by its smallest doc_id.

    A null text counts as empty. Texts without words have the fingerprint 0, which is linked like
    any other. Rows without an id belong to their group but never name it, unless no row of it has
    an id: then component_id is null. Other columns are ignored.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        prints = [text_fingerprint(text, shingle_words) for text in texts]
        return pd.Series(np.array(prints, dtype=np.uint64).view(np.int64))

    folder = run_dir(docs.sparkSession, "near-duplicates")
    prints = docs.select("doc_id", fingerprint(F.col("text").cast("binary")).alias("fingerprint"))
    prints = write_table(prints, f"{folder}/fingerprints")

    distinct = write_table(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/distinct")
    anchored = _anchored(distinct.select("fingerprint"), max_bits)
    links = link_within_groups(anchored, lambda prints: spanning_links(prints, max_bits))
    linked = connected_components(links).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(linked, "fingerprint", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """`docs` with one document of each near-duplicate group, the one with the smallest doc_id.

    Rows without an id stay, and so do all rows that share the id of the document kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    return docs.join(groups.where("doc_id > component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
