"""Small made-up document tables for the tests of the corpus operators."""

import random

SYLLABLES = ["ba", "den", "ku", "lor", "mi", "né", "sol", "tra", "vex", "zu"]


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words)).capitalize() + "."


def texts(count: int, seed: int = 1) -> list[str]:
    """Texts of one to a few lines."""
    draw = random.Random(seed)
    return ["\n".join(sentence(draw, draw.randint(6, 40)) for _ in range(draw.randint(1, 5))) for _ in range(count)]


ODD_TEXTS = [None, "", " \t\n ", "one", "One two", "ÀÉ Straße ΑΣ İi á \x1c x", "a  b\x0bc\r\nd", "x " * 30000, "!!! ... ###"]


def documents(spark, rows, extra=True):
    """(doc_id, text) rows as a table, with further columns whose names operators also use."""
    if not extra:
        return spark.createDataFrame(rows, "doc_id long, text string")
    return spark.createDataFrame(
        [(*row, "x", 1, "y") for row in rows], "doc_id long, text string, kept string, n_words int, component_id string"
    )
