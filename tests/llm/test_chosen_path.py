import random
import re

import numpy as np

from bookline.llm import chosen_path
from bookline.llm.chosen_path import linked_groups, linked_sets, shingles, similar_documents, sketch
from bookline.llm.components import connected_components
from bookline.plans.workspace import run_dir

from .samples import ODD_TEXTS, documents, sentence


def shingle_set(text, length=4):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    length = min(length, len(words))
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)} if words else set()


def components(rows):
    """The smallest id that each document is connected with, by comparing all sets."""
    sets = [(i, shingle_set(text)) for i, text in rows]
    names = {i: i for i, _ in rows}
    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b) and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = {node: low if name == high else name for node, name in names.items()}
    return names


def edited(draw, text, share):
    return " ".join(sentence(draw, 1)[:-1] if draw.random() < share else word for word in text.split(" "))


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    # Small nodes and parts, so that trees branch and groups are split.
    monkeypatch.setattr(chosen_path, "SMALL_NODE", 4)
    monkeypatch.setattr(chosen_path, "PART", 8)
    draw = random.Random(3)
    some = [sentence(draw, draw.randint(5, 90)) for _ in range(60)]
    texts = some + [edited(draw, text, draw.choice([0, 0.01, 0.02, 0.05])) for text in some for _ in range(2)]
    texts += [edited(draw, some[0] + some[1] + some[2], 0.02) for _ in range(60)]  # a large group of near copies
    rows = [*enumerate(texts + ODD_TEXTS)]
    draw.shuffle(rows)
    found = similar_documents(documents(spark, [*rows, (None, some[0]), (None, None)]), 4).collect()
    assert len(found) == len(rows) + 2
    names, texts = components(rows), dict(rows)
    assert len(set(names.values())) < len(rows) - 80
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None
        else:
            assert (row.n_shingles, row.component_id) == (len(shingle_set(texts[row.doc_id])), names[row.doc_id])
    assert similar_documents(documents(spark, []), 4).count() == 0


def test_large_groups_are_linked_across_parts(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "PART", 5)
    # Chains of overlapping sets: neighbours are similar, ends are not.
    chain = [np.arange(i, i + 20, dtype=np.uint64).tobytes() for i in range(40)]
    alone = [np.arange(1000 * i, 1000 * i + 20, dtype=np.uint64).tobytes() for i in range(1, 8)]
    rows = [(7, i, 47, 0, value) for i, value in enumerate(chain + alone)]
    table = spark.createDataFrame([(k, n, s, p, bytearray(v)) for k, n, s, p, v in rows], "key long, node long, size long, pivot long, value binary")
    links = linked_groups(table, lambda values: linked_sets(values, 0.8), run_dir(spark, "test"))
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert {found[i] for i in range(40)} == {0}
    assert all(found.get(i, i) == i for i in range(40, 47))


def test_sketches_agree_as_often_as_sets_are_similar():
    draw = np.random.default_rng(2)
    agree = []
    for _ in range(200):
        values = draw.integers(0, 1 << 63, 110).astype(np.uint64)
        agree.append((sketch(np.unique(values[:100])) == sketch(np.unique(values[10:]))).mean())
    assert abs(np.mean(agree) - 90 / 110) < 0.02
    assert 0.02 < np.std(agree) < 0.05
    assert len(shingles(b"a b c d e a b c d", 4)) == 5
