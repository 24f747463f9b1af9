"""Fingerprints: equal for equal texts, alike for edited ones. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from larder.llm.fingerprints import CELL_BITS, add_fingerprints, lexicon, likeness


def test_likeness_follows_the_shared_words(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(5000)]
    rows = []
    for i in range(300):
        own = rng.sample(words, rng.choice([20, 80, 400]))
        edited = own[:len(own) * 3 // 4] + rng.sample(words, len(own) // 4)
        rows.append((i, " ".join(["the", *own]), " ".join(["the", *own]).upper(), " ".join(["the", *edited]),
                     " ".join(["the", *rng.sample(words, 80)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string, loud string, edited string, other string")
    marked = add_fingerprints(docs, lexicon(docs, rarest=0.0), {f"of_{c}": c for c in docs.columns[1:]})
    means = marked.select(*[F.avg(likeness(F.col("of_text"), F.col(f"of_{c}"))).alias(c) for c in docs.columns[1:]]).first()
    assert means["text"] == means["loud"] == 1
    assert 0.45 < means["edited"] < 0.7  # they share three fifths of their words
    assert means["other"] < 0.1


def test_only_words_of_the_band_count(spark):
    docs = spark.createDataFrame([(i, f"the common{i % 20} once{i}") for i in range(100)], "id long, text string")
    cells = lexicon(docs, rarest=0.02, most_frequent=0.1)
    assert len(cells) == (1 << CELL_BITS) // 64
    assert 18 <= sum(cell.bit_count() if cell >= 0 else 64 - (~cell).bit_count() for cell in cells) <= 20
    changed = spark.createDataFrame([("the common1 once1", "a common1 new")], "a string, b string")
    marked = add_fingerprints(changed, cells, {"x": "a", "y": "b"}).first()
    assert marked["x"] == marked["y"] != ""


def test_odd_texts(spark):
    rows = [(None, ""), (" \n\t", None), ("word " * 50_000, "WORD"), ("no such words", "no such Words")]
    docs = spark.createDataFrame(rows, "text string, `text terms` string")
    marked = add_fingerprints(docs, lexicon(docs.limit(0)), {"a": "text", "b": "text terms"}).select(
        "a", "b", likeness(F.col("a"), F.col("b")).alias("near")).collect()
    assert [r["near"] for r in marked] == [1, 1, 1, 1]
    assert marked[0]["a"] == marked[1]["a"] == ""
    assert add_fingerprints(docs.limit(0), [0] * (1 << CELL_BITS - 6), {"a": "text"}).count() == 0
