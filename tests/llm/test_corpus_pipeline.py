"""The corpus pipeline from raw documents to token ids.  Texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlab.llm import byte_bpe, contamination, language
from cohortlab.llm.queries import rank_file

WORDS = {
    "en": "the ship carried wheat and timber north while winter storms kept smaller boats inside their harbours for weeks".split(),
    "de": "das schiff brachte weizen und holz nach norden während kleinere boote wochenlang im hafen auf besseres wetter warteten".split(),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(1)

    def text(lang: str, lines: int = 6) -> str:
        return "\n".join(" ".join(rng.choices(WORDS[lang], k=rng.randint(12, 20))) + f" {rng.randrange(10**6)}" for _ in range(lines))

    passage = " ".join(f"item{i}" for i in range(30))
    rows = [(i, text(lang), lang, None) for i, lang in enumerate(["en", "de"] * 30)]
    original = rows[4][1]
    changed = original.replace(" ", " very ", 1)
    rows += [
        (100, original, "en", "a copy"), (101, changed, None, "one word more"), (102, "12345 67890\n!!!", None, "no language"),
        (103, None, "en", "no text"), (104, "", None, "empty"), (105, passage + " and", "en", "leaked"), (106, text("en", 2), None, "keep me"),
    ]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_lines string").withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_keeps_clean_documents_once(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == [*docs.columns, "token_ids"]
    rows = {r["doc_id"]: r for r in result.collect()}
    assert set(rows) == {*range(60), 106}
    assert rows[106]["n_lines"] == "keep me" and rows[0]["n_lines"] is None
    bpe = byte_bpe.tokenizer(rank_file())
    assert all(bpe.decode(r["token_ids"]).decode() == r["text"] and r["n_chars"] == len(r["text"]) for r in rows.values())


def test_stages_judge_their_own_input(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    known = language.keep_identified(docs, language.learn_prototypes(docs, F.lit(True)))
    assert known.columns == docs.columns
    assert {r[0] for r in docs.exceptAll(known).select("doc_id").collect()} == {102, 103, 104}
    clean = contamination.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    assert {r[0] for r in docs.exceptAll(clean).select("doc_id").collect()} == {105}
    assert contamination.drop_contaminated(docs.limit(0), spark.read.parquet(f"{tables}/benchmark.parquet")).isEmpty()
    alike = corpus_pipeline.drop_similar_documents(spark, docs, tables)
    assert {r[0] for r in docs.exceptAll(alike).select("doc_id").collect()} == {100, 101}
