import re

from pyspark.sql import functions as F

from bookline.llm.decontamination import drop_contaminated, mark_contamination

from .samples import ODD_TEXTS, documents, texts


def words_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def expected(text, items):
    """Every window of every item at every place."""
    words, hit, found = words_of(text), set(), set()
    for item, pattern in items:
        wanted = words_of(pattern)
        size = min(13, len(wanted))
        for k in range(len(wanted) - size + 1 if size else 0):
            for i in range(len(words) - size + 1):
                if words[i : i + size] == wanted[k : k + size]:
                    hit |= set(range(i, i + size))
                    found.add(item)
    return len(words), len(hit), sorted(str(item) for item in found if item is not None)


def test_every_occurrence_is_found(spark):
    passages = texts(12, 20)
    items = [*enumerate(passages), (50, "ba"), (51, "Ku, ku"), (52, None), (53, "..."), (None, passages[0]), (2, passages[3]), (10, passages[1])]
    docs = texts(25) + [f"{a} {b}" for a, b in zip(texts(12, 4), passages)] + passages + ["ku ku ku ku", "ba"] + ODD_TEXTS[:7]
    docs += [" ".join(passages[5].upper().split()[2:18]) + " !"]
    table, benchmark = documents(spark, [*enumerate(docs)]), spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 25, 400):
        for row in mark_contamination(table, benchmark, block_bytes=block_bytes).collect():
            hits = row.benchmark_hits
            assert (hits.n_words, hits.n_hit, hits["items"]) == expected(docs[row.doc_id], items), row.doc_id
            assert sum(span.length for span in hits.spans) == hits.n_hit


def test_contaminated_documents_go(spark):
    passage, clean = texts(1, 30)[0], texts(6, 31)
    table = documents(spark, [(0, clean[0]), (1, clean[1] + " " + passage), (2, " ".join(clean) * 40 + passage), (None, None)])
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = drop_contaminated(table, benchmark)
    assert {row.doc_id for row in kept.collect()} == {0, 2, None} and kept.columns == table.columns
    assert drop_contaminated(table, benchmark.where(F.lit(False))).count() == 4
    assert drop_contaminated(table.limit(0), benchmark).count() == 0
