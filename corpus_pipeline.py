"""Turn a raw document table into tokenised training data.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with all their columns; the last one adds the token ids.  `run` writes every
stage as Parquet and reads it back, so a stage works on stored rows only:

1. language: documents without a recognisable language go;
2. lines: lines that stand earlier in the corpus are cut out;
3. similar documents: one of each group of near copies stays;
4. benchmark: documents with benchmark passages go;
5. tokens: byte-pair token ids of the remaining texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import byte_bpe, contamination, language, line_dedup, set_join
from cohortlab.llm.queries import rank_file
from cohortlab.sources.files import run_dir, write_table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language.keep_identified(docs, language.learn_prototypes(docs, F.lit(True)))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return line_dedup.keep_new_lines(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return set_join.keep_one_of_each_group(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return byte_bpe.encode_documents(docs, rank_file())


STAGES = [
    ("language", identify_languages),
    ("lines", cut_repeated_lines),
    ("similar documents", drop_similar_documents),
    ("benchmark", drop_contaminated_documents),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), f"{folder}/stage-{i}")
    return docs
