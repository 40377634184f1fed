"""Identify licence texts by the digest of their canonical form.

Copies of one licence differ in case, punctuation, line breaks, copyright lines and British or
American spelling. All of that is normalised away, so equal licences have equal digests, and a
hash join with the digests of known texts identifies them. A document is looked up as a whole, and so
is each of its lines, since notices often stand on a line of their own in a longer text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookline.llm.licence_texts import LICENCE_TEXTS

# Spellings that mean the same in a licence: what is written, and what it becomes.
SPELLINGS = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-commercial", "noncommercial"),
    ("non-infringement", "noninfringement"),
    ("acknowledgement", "acknowledgment"),
    ("authoris", "authoriz"),
    ("recognis", "recogniz"),
    ("favour", "favor"),
    ("fulfil ", "fulfill "),
    ("http://", "https://"),
    ("&", "and"),
]
# A copyright line names a year, a sign or a holder; other lines may begin with the word "copyright" by their wrapping.
COPYRIGHT_LINE = (
    r"^\W*(?:©.*|(?i:\(c\)\s*(?:copyright\b\W*)?[\d<\[{].*|copyright\b[\s:,]*(?:\(c\)|©|\d{4}|[<\[{]|by\s).*|all rights reserved\W*)"
    r"|Copyright:?\s+(?!(?:Holder|Owner|Notice|Law|Act|Licen[cs]e|And|Or)s?\b)\p{Lu}.*)$"
)


def canonical_line(line: Column) -> Column:
    """A line in canonical form; a copyright line becomes empty."""
    line = F.lower(F.regexp_replace(line, COPYRIGHT_LINE, ""))
    for written, meant in SPELLINGS:
        line = F.replace(line, F.lit(written), F.lit(meant))
    return F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))


def _texts_to_look_up(docs: DataFrame) -> DataFrame:
    """Each document as (place, canonical): place 0 is the whole text, the others are its lines from 1 on."""
    lines = F.transform(F.split("text", "\n"), canonical_line)
    docs = docs.withColumn("_lines", lines)
    whole = F.array_join(F.filter("_lines", lambda line: line != ""), " ")
    return docs.withColumn("_texts", F.concat(F.array(whole), "_lines")).drop("_lines", "text")


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """The table (license_id, digest) of known texts."""
    known = _texts_to_look_up(spark.createDataFrame(texts, "license_id string, text string"))
    return known.select("license_id", F.sha2(F.get("_texts", F.lit(0)), 256).alias("digest")).dropDuplicates(["digest"])


def find_licences(docs: DataFrame, texts: list[tuple[str, str]] = LICENCE_TEXTS) -> DataFrame:
    """The licences of `docs` (doc_id, text), one row per doc_id.

    `license_id` is the licence that the whole text is, or null; `notices` holds the licences that a
    line of it is, sorted. `texts` are (licence id, text) pairs known to the caller; being an argument,
    they are few enough to broadcast.

    Only copyright lines and blank ones are left out of a comparison, so a licence with an added clause
    does not match. Null and empty texts have no licence. Rows that share a doc_id, or have none,
    are put together in one row. Other columns are ignored.
    """
    known = F.broadcast(known_digests(docs.sparkSession, texts))
    looked_up = _texts_to_look_up(docs.select("doc_id", "text"))
    places = looked_up.select("doc_id", F.posexplode("_texts").alias("place", "text")).where("text != ''")
    matches = places.withColumn("digest", F.sha2("text", 256)).join(known, "digest")
    found = matches.groupBy("doc_id").agg(
        F.min(F.when(F.col("place") == 0, F.col("license_id"))).alias("license_id"),
        F.sort_array(F.collect_set(F.when(F.col("place") > 0, F.col("license_id")))).alias("notices"),
    )
    everything = docs.select("doc_id", F.lit(None).cast("string").alias("license_id"), F.array().cast("array<string>").alias("notices"))
    return found.union(everything).groupBy("doc_id").agg(
        F.max("license_id").alias("license_id"), F.max("notices").alias("notices")
    )
