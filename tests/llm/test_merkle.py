import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bookline.llm import merkle
from bookline.llm.merkle import folded_root, proof_digest, prove_rows, row_digest

from .samples import ODD_TEXTS, documents


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_and_siblings(leaves):
    """The root over a list of digests and each one's siblings, node by node."""
    siblings, level = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(level) > 1:
        parents = []
        for start in range(0, len(level), 3):
            run = level[start : start + 3]
            for node in run:
                for i in node[1]:
                    siblings[i] += [other[0] for other in run if other is not node]
            parents.append((digest(*[node[0] for node in run]), [i for node in run for i in node[1]]))
        level = parents
    return level[0][0], siblings


@pytest.mark.parametrize("sizes", [[1], [2, 1], [1, 3, 4, 9, 10, 27, 28, 200]])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes, monkeypatch):
    # Small blocks, so that a few hundred rows need several rounds.
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 9)
    rows = [(g * 1000 + i * 3 - 5, None if g == 0 else f"s{g}é") for g, size in enumerate(sizes) for i in range(size)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, source string, proof string, size int")
    table = table.withColumn("leaf", row_digest([F.col("doc_id"), F.col("source")]))
    found = prove_rows(table.repartition(5), "source", "doc_id", "leaf")
    other = F.lit("0" * 64)
    found = found.select("*", folded_root(F.col("leaf"), F.col("proof")).alias("folded"), folded_root(other, F.col("proof")).alias("forged"), proof_digest(F.col("proof")).alias("siblings"))
    found = {row.doc_id: row for row in found.collect()}
    assert len(found) == len(rows)

    def leaf(doc_id, source):
        return digest(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in (doc_id, source)])

    groups = {}
    for doc_id, source in sorted(rows, key=lambda row: (row[1] is not None, row[1] or "", row[0])):
        groups.setdefault(source, []).append(doc_id)
    trees = [root_and_siblings([leaf(doc_id, source) for doc_id in ids]) for source, ids in groups.items()]
    root, above = root_and_siblings([tree[0] for tree in trees])
    for ids, (subroot, siblings), upper in zip(groups.values(), trees, above, strict=True):
        for doc_id, own in zip(ids, siblings, strict=True):
            row = found[doc_id]
            assert (row.subroot, row.root, row.folded) == (subroot, root, root)
            assert row.siblings == digest(*own, *upper)
            assert row.forged != root and row.size == 1


def test_odd_rows(spark):
    rows = [*enumerate(ODD_TEXTS), (3, "one"), (3, "one"), (3, "two"), (None, None), (None, "x")]
    table = documents(spark, rows).withColumn("leaf", row_digest([F.col("doc_id"), F.col("text")]))
    roots = set()
    for parts in (1, 4):
        found = prove_rows(table.repartition(parts), "kept", "doc_id", "leaf")
        found = found.select("*", folded_root(F.col("leaf"), F.col("proof")).alias("folded")).collect()
        assert len(found) == len(rows) and all(row.folded == row.root for row in found)
        roots.add(found[0].root)
    assert len(roots) == 1
    assert prove_rows(table.limit(0), "kept", "doc_id", "leaf").count() == 0
