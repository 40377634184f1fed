import re
from collections import Counter

from bookline.llm.quality_rules import clean_documents, rate_documents

from .samples import ODD_TEXTS, documents, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    """The definition, word by word."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    failed = len(words) < 50 or 2 * len(covered) > len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_their_definition(spark):
    repeated = ["a b c d a b c e", "a a a a a", "x y z\nx y z\n\nx y z", "a b c b c a b c a | # <b>", *("la " * n for n in range(1, 7))]
    rows = [*enumerate(texts(40) + ODD_TEXTS + repeated + [t + "\n" + t for t in texts(5, 9)]), (None, "no id")]
    rated = rate_documents(documents(spark, rows)).collect()
    expected = {number: measures(text) for number, text in rows}
    for row in rated:
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        assert found == expected[row.doc_id], row.doc_id
        assert not (row.base_failed and row.kept)


def test_lines_that_break_a_rule_go(spark):
    prose = "\n".join(texts(4, 3))
    # Made-up page furniture.
    menu, legal, shouting = "Home | News | Sport | About us.", "© 2020 Acme. All rights reserved.", "BUY!! NOW!! CHEAP!! DEALS!!"
    table = documents(spark, [(1, f"{menu}\n{prose}\n\n{legal}\n{shouting}\nno end"), (2, prose), (3, f"{menu}\n" * 30 + prose[:300])])
    kept = {row.doc_id: row.text for row in clean_documents(table).collect()}
    assert kept == {1: prose + "\n", 2: prose}
    assert clean_documents(table).columns == table.columns
    assert rate_documents(documents(spark, [])).count() == 0
