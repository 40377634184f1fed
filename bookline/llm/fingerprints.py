"""SimHash fingerprints: 64-bit numbers that differ in few bits when the hashed parts are mostly equal.

Spark holds them in signed bigint columns, numpy computes with them as unsigned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are 1 where they are 1 in over half of `hashes` (unsigned 64-bit)."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def spanning_links(fingerprints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Positions (member, first of its component) under links of at most `max_bits` differing bits."""
    fingerprints = fingerprints.view(np.uint64)
    if len(fingerprints) == 2:  # by far the most frequent size
        if int(fingerprints[0] ^ fingerprints[1]).bit_count() <= max_bits:
            yield 1, 0
        return
    unseen = np.ones(len(fingerprints), dtype=bool)
    for root in range(len(fingerprints)):
        if not unseen[root]:
            continue
        unseen[root] = False
        reached = [root]
        while reached:
            near = np.bitwise_count(fingerprints ^ fingerprints[reached.pop()]) <= max_bits
            new = np.flatnonzero(near & unseen).tolist()
            unseen[new] = False
            reached += new
            yield from ((member, root) for member in new)
