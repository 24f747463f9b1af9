"""Which lines are compared at all, and what is left on disk. All texts are made up for the tests."""

from __future__ import annotations

import time

from larder.llm import line_dedup

PHRASE = "one two three four five six seven eight nine ten"


def test_lines_of_very_different_length_are_not_compared(spark, monkeypatch):
    compared, stored = {}, line_dedup.stored

    def watched(df, name):
        compared[name] = stored(df, name)
        return compared[name]

    monkeypatch.setattr(line_dedup, "stored", watched)
    # All of the first line stands in the second, which is too long to match it; the last two lines match.
    long_line = " ".join([PHRASE, *(f"w{i}" for i in range(4))])
    other = " ".join(f"x{i}" for i in range(30))
    texts = [PHRASE, long_line, other, other + " more"]
    result = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc"]["doc_id"]: r["text"] for r in result.collect()} == dict(enumerate([*texts[:3], ""]))
    assert compared["meeting_lines"].count() == 2


def test_shuffled_rows_leave_the_disk_when_they_are_written(spark):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = manager.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    texts = [PHRASE, PHRASE + " eleven", "another line of seven words in all"]
    line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    end = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left
