"""The corpus pipeline as a whole and stage by stage. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from larder.llm.piece_codec import decode_tokens
from larder.llm.queries import pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens long, `a.b` string"


def corpus() -> list[tuple]:
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(80)]
    near = texts[5].rsplit(" ", 1)[0] + " changed"
    odd = [None, "", " \n\t", "one two three", "again " * 500, texts[3].upper(), near, " ".join(rng.choices(words, k=40_000))]
    rows = [(i, text, "en", None if i % 5 == 4 else f"s{i % 5}", i, "x") for i, text in enumerate([*texts, *odd])]
    return [*rows, rows[0], rows[0]]


def test_whole_run_keeps_one_of_each_good_text(spark, scratch_dir):
    spark.createDataFrame(corpus(), SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, scratch_dir)
    assert result.columns == ["doc_id", "lang", "source", "a.b", "n_tokens", "tokens"]
    rows = result.collect()
    clean = {*range(80), 87}
    assert {r["doc_id"] for r in rows} <= clean
    assert len({r["doc_id"] for r in rows}) > 0.6 * len(clean)  # the mix may leave out documents of large sources
    assert all(r["n_tokens"] == len(r["tokens"]) for r in rows)
    texts = {row[0]: row[1] for row in corpus()}
    for row in decode_tokens(result, pieces()).select("doc_id", "text").collect():
        assert row["text"] == texts[row["doc_id"]]


def test_filters_keep_the_columns_and_clean_documents(spark, scratch_dir):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        docs = spark.read.parquet(f"{scratch_dir}/{number}")
        assert docs.schema.names == ["doc_id", "text", "lang", "source", "n_tokens", "a.b"]
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[0, 0, *range(80), 85, 86, 87], [*range(80), 86, 87], [*range(80), 87]]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_tables_pass_through(spark, scratch_dir, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), scratch_dir).count() == 0
