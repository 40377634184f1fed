import re

import numpy as np
import xxhash

from bookline.llm.groups import link_within_groups
from bookline.llm.fingerprints import spanning_links
from bookline.llm.components import connected_components
from bookline.llm.simhash_dedup import anchors_of, drop_near_duplicates, near_duplicate_groups

from .samples import ODD_TEXTS, documents, texts


def fingerprint(text):
    """The definition, bit by bit."""
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    """Smallest reachable position of each fingerprint, by comparing all."""
    names = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= bits and names[i] > names[j]:
                    names[i], changed = names[j], True
    return names


def test_groups_equal_those_of_all_pairs(spark):
    some = texts(25)
    near = [t.replace(" ba", " bo", 1) for t in some] + [t + " Also." for t in some[:10]] + [some[0]] * 4
    rows = [*enumerate(some + near + ODD_TEXTS)]
    prints = [fingerprint(text) for _, text in rows]
    names = components(prints, 4)
    found = near_duplicate_groups(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.fingerprint % 2**64 == prints[row.doc_id]
        assert row.component_id == names[row.doc_id]
    kept = drop_near_duplicates(documents(spark, rows))
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(names))


def test_rows_without_id(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (7, "a b c d e"), (None, "p q r s t"), (7, "a b c d e")]
    found = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted((str(row.doc_id), str(row.component_id)) for row in found) == [
        ("7", "7"), ("7", "7"), ("None", "7"), ("None", "7"), ("None", "None"),
    ]
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_halves_two_bits_apart_share_an_anchor():
    draw = np.random.default_rng(3)
    for _ in range(300):
        value = int(draw.integers(0, 1 << 32))
        other = value ^ (1 << int(draw.integers(0, 32))) ^ (1 << int(draw.integers(0, 32)))
        first, second = (set(anchors_of(np.array([x], np.uint64), 1)[0].tolist()) for x in (value, other))
        assert first & second


def test_large_groups_are_compared_in_chunks(spark):
    draw = np.random.default_rng(4)
    prints = sorted({int(x) for x in draw.integers(0, 1 << 11, 400)})
    rows = [(key, value) for key in (1, 2) for value in prints] + [(3, 5)]
    keyed = spark.createDataFrame(rows, "key long, node long")
    whole = {(r.node, r.component) for r in connected_components(link_within_groups(keyed, lambda p: spanning_links(p, 1))).collect()}
    parts = link_within_groups(keyed, lambda p: spanning_links(p, 1), group_rows=7)
    assert {(r.node, r.component) for r in connected_components(parts).collect()} == whole
    names = components(prints, 1)
    assert whole == {(prints[i], prints[names[i]]) for i in range(len(prints)) if names.count(names[i]) > 1}
