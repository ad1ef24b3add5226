"""The corpus operators applied to the tables of one folder.

Each function takes (spark, tables_dir) and reads whole tables.  The functions on
documents return one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (
    byte_bpe,
    contamination,
    edit_fingerprint,
    language,
    line_dedup,
    near_vectors,
    repeated_bytes,
    repeated_passages,
    secret_scan,
    set_join,
    sharding,
    whitening,
)
from cohortlab.sources.files import run_dir, write_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def rank_file(folder: str | None = None) -> bytes:
    """Content of the tokenizer's rank file in `folder` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the labelled ones is held out from learning."""
    docs = _documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.identify_language(docs, language.learn_prototypes(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, digest and places."""
    return secret_scan.scan_secrets(_documents(spark, tables_dir))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training shard and slot of every document."""
    return sharding.assign_shards(_documents(spark, tables_dir))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit-tolerant fingerprint of every document, compared with an edited copy's and the next document's.

    `like_id` is the least doc_id of the documents that are alike.
    """
    prints = ("fingerprint", "edited_fingerprint")
    compared = edit_fingerprint.compare_with_edited(_documents(spark, tables_dir)).withColumns({c: F.unhex(c) for c in prints})
    stored = write_table(compared, f"{run_dir(spark, 'fingerprints')}/compared")
    return edit_fingerprint.group_alike(stored).withColumns({c: F.lower(F.hex(c)) for c in prints})


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-pair token count of every document, with digests of its ids and of the decoded text."""
    return byte_bpe.encoding_digests(_documents(spark, tables_dir), rank_file())


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that every document contains, and how much of it they cover."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return contamination.find_contamination(_documents(spark, tables_dir), benchmark)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that remain after removing passages that stand earlier."""
    return repeated_passages.remove_repeated_passages(_documents(spark, tables_dir))


def document_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that remain after removing strings that stand elsewhere too."""
    return repeated_bytes.remove_repeated_bytes(_documents(spark, tables_dir))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every document."""
    return set_join.group_similar(_documents(spark, tables_dir))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand earlier, exactly or but for one word or character."""
    cleaned = line_dedup.remove_repeated_lines(_documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_lines", "n_repeated", "n_near", "text")


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of every embedding, among those of its label."""
    return near_vectors.group_near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 principal components of every embedding, each with variance 1."""
    return whitening.whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
