"""The corpus operators applied to the tables of a folder, each returning ids and digests of its results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookline.functions import is_finite
from bookline.llm.chosen_path import similar_documents
from bookline.llm.decontamination import is_contaminated, mark_contamination
from bookline.llm.hard_negatives import hard_negatives
from bookline.llm.licence_lookup import find_licences
from bookline.llm.lm_scoring import score_documents
from bookline.llm.merkle import folded_root, proof_digest, prove_rows, row_digest
from bookline.llm.packing import pack_documents
from bookline.llm.quality_rules import rate_documents
from bookline.llm.sharding import shuffle_into_shards
from bookline.llm.simhash_dedup import near_duplicate_groups
from bookline.llm.warc import read_archives, write_archives
from bookline.plans.workspace import run_dir, ship_code, write_table
from bookline.sources.tables import read_table


def word_tokenizer() -> str:
    """The tokenizer file that the packed sequences are for, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, for jobs that run Python on the executors."""
    ship_code(spark)
    return read_table(spark, folder, name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = pack_documents(_table(spark, folder, "documents"), word_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "padding"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives say of each page after a round trip through WARC files."""
    target = run_dir(spark, "warc")
    archives = write_table(write_archives(_table(spark, folder, "pages"), f"{target}/archives"), f"{target}/list")
    records = read_archives(archives, payloads=False)

    def page(record: str):
        return F.regexp_extract(record, r"^urn:page:(-?\d+)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "digest_ok",
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and the licence notices that it contains."""
    return find_licences(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the cleaning verdict for each document."""
    return rate_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of each document."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document under a reproducible shuffle into 16 shards."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = shuffle_into_shards(rows, ["doc_id", "size", "text_crc32"])
    return placed.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's tokens are predicted from their neighbours, by a model of the whole corpus."""
    return score_documents(_table(spark, folder, "documents"), word_tokenizer()).select(
        "doc_id", "n_tokens", "log_likelihood", "mean_log_likelihood"
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document repeats, and whether that makes it unfit for training."""
    marked = mark_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hits = F.col("benchmark_hits")
    return marked.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        is_contaminated(hits).alias("contaminated"),
    )


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The proof that each document belongs to the corpus, tried on copies of which half lost their line breaks."""
    docs = read_table(spark, folder, "documents")
    stripped = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    columns = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        "doc_id", "source", row_digest([*columns, F.col("text")]).alias("leaf"),
        row_digest([*columns, F.coalesce(stripped, "text")]).alias("received"),
    )
    proved = prove_rows(leaves, "source", "doc_id", "leaf")
    folded = folded_root(F.col("received"), F.col("proof"))
    checked = proved.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def mined_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with whole-number components and a seventh of the labels changed."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", is_finite)
    rows = _table(spark, folder, "embeddings").where(finite)
    rows = rows.select(F.col("vec_id").alias("id"), label.cast("long").alias("label"), whole.alias("vector"))
    return hard_negatives(rows, F.col("id") % 100 == 0)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with mostly equal shingles of four words that each document belongs to."""
    groups = similar_documents(_table(spark, folder, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
