"""Clean documents line by line, and reject those that lose too much.

A line is removed when it breaks a rule for punctuation, navigation or boilerplate. A document is
kept when it is long enough, does not repeat itself, and most of its text outlives the cleaning.
Everything is a column expression over one row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# Prose ends in one of these, closing quotes and brackets aside.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*\s*$"""
# Marks strung together (%%%, !!) as decoration between words, and how many of them a line may have.
DECORATION = r"[#*$%&<>!?|]{2,}"
MOST_DECORATIONS = 2
# Separators of menus and link lists, and how many of them a line may have.
SEPARATORS = r"[|›•·]"
MOST_SEPARATORS = 2
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|copyright|licensed under|released under the|"
    r"cookie policy|privacy policy|terms of (?:use|service)|enable javascript|"
    r"sign in|log in|subscribe to our|share on (?:facebook|twitter))\b"
)


def breaks_punctuation_rule(line: Column) -> Column:
    return ~line.rlike(SENTENCE_END) | (F.regexp_count(line, F.lit(DECORATION)) > MOST_DECORATIONS)


def is_navigation(line: Column) -> Column:
    return F.regexp_count(line, F.lit(SEPARATORS)) > MOST_SEPARATORS


def is_boilerplate(line: Column) -> Column:
    return line.rlike(BOILERPLATE)


def _text_measures(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the column `_text`."""
    words = F.array_remove(F.split("_text", f"{WHITE_SPACE}+"), "")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(rf"[^\x20\x09-\x0D]"))
    docs = docs.withColumns({"_words": words, "_lines": lines})
    # Hashes of all three-word windows. Windows are sorted with their positions only if any two are equal.
    starts = F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    windows = F.transform(starts, lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)))
    docs = docs.withColumn("_windows", windows)
    placed = F.array_sort(F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_placed", F.when(repeats, placed))

    def repeated(item: Column, i: Column) -> Column:
        before, after = F.get("_placed", i - 1)["window"], F.get("_placed", i + 1)["window"]
        return F.coalesce(before == item["window"], F.lit(False)) | F.coalesce(after == item["window"], F.lit(False))

    starts = F.sort_array(F.transform(F.filter("_placed", repeated), lambda item: item["at"]))
    docs = docs.withColumn("_starts", starts)
    # Repeated windows may overlap: each adds the words up to the start of the next one.
    added = F.transform("_starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - at, F.lit(3))))
    covered = F.aggregate(added, F.lit(0).cast("long"), lambda total, words: total + words)
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    })


def rate_documents(docs: DataFrame, min_words: int = 50, most_repeated: float = 0.5, most_lost: float = 0.5) -> DataFrame:
    """Add measures, the cleaned text and the verdict to `docs` (text, ...).

    New columns: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`;
    `base_failed` (too short, or too many words in repeated three-word windows); `clean_text` (the text
    without the lines that break a rule); `lost` (the share of characters in such lines, blank lines
    aside); and `kept`, the verdict. Columns of these names in `docs` are replaced.

    A null or empty text has no words, fails for length, and loses nothing. Rows are judged one by one,
    so repeated rows get the same verdict.
    """
    added = [
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "clean_text", "lost", "kept",
    ]
    own = [name for name in docs.columns if name not in added]
    measured = _text_measures(docs.select(*own, F.coalesce("text", F.lit("")).alias("_text")))

    def stays(line: Column) -> Column:
        blank = ~line.rlike(r"\S")
        return blank | ~(breaks_punctuation_rule(line) | is_navigation(line) | is_boilerplate(line))

    def characters(lines: Column) -> Column:
        return F.length(F.array_join(lines, ""))

    judged = measured.withColumn("_left", F.filter(F.split("_text", "\n"), stays))
    whole = F.length(F.replace("_text", F.lit("\n"), F.lit("")))
    judged = judged.withColumns({
        "base_failed": (F.col("n_words") < min_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words")),
        "clean_text": F.array_join("_left", "\n"),
        "lost": F.when(whole > 0, 1 - characters(F.col("_left")) / whole).otherwise(0.0),
    })
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= most_lost))
    # A filter on the results would be moved below the steps above, and repeat each of them for every
    # use in the next one. It cannot pass a row number, so the results travel in a struct with one.
    rated = judged.select(*own, F.struct(*added, F.monotonically_increasing_id().alias("row")).alias("_rated"))
    return rated.select(*own, *[F.col("_rated")[name].alias(name) for name in added])


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents of `docs` that pass, with their cleaned texts."""
    rated = rate_documents(docs).where("kept")
    columns = [F.col("clean_text").alias("text") if name == "text" else F.col(name) for name in docs.columns]
    return rated.select(*columns)
