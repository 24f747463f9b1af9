"""Streaming review counters: a stopped and resumed run equals one run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from larder.functions.dates import parse_review_date
from larder.plans import streaming as st
from larder.sources.tables import INTERACTIONS_SCHEMA
from larder.streaming.reviews import read_quarantine
from tests.conftest import data_dir, rows


def _feed(spark, scratch, parts):
    """Split the odd review table into ``parts`` files written one by one into a feed folder."""
    reviews = spark.read.schema(INTERACTIONS_SCHEMA).parquet(str(data_dir() / "odd" / "interactions.parquet"))
    tagged = reviews.withColumn("_part", F.abs(F.xxhash64(*reviews.columns)) % parts)
    feed = os.path.join(scratch, "feed")
    return reviews, tagged, feed


def _write_part(tagged, feed, i):
    tagged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(feed, f"part{i}"))


def _run_twice(spark, scratch, run):
    reviews, tagged, feed = _feed(spark, scratch, 3)
    work = os.path.join(scratch, "work")
    for i in range(2):
        _write_part(tagged, feed, i)
    first = run(spark, feed + "/*", work)
    first.count()
    _write_part(tagged, feed, 2)
    resumed = run(spark, feed + "/*", work)
    again = run(spark, feed + "/*", work)
    return reviews, resumed, again


def test_recipe_counts_resume(spark, scratch_dir):
    reviews, resumed, again = _run_twice(spark, scratch_dir, st.run_recipe_counts)
    expected = (reviews.filter(F.col("recipe_id").isNotNull()).groupBy("recipe_id")
                .agg(F.count(F.lit(1)).alias("interactions"), F.avg(F.col("rating").cast("double")).alias("m")))
    assert rows(resumed.collect()) == rows(expected.collect()) == rows(again.collect())


def test_daily_reviews_resume(spark, scratch_dir):
    reviews, resumed, _ = _run_twice(spark, scratch_dir, st.run_daily_reviews)
    day = F.to_date(parse_review_date(F.col("date")))
    expected = (reviews.select(day.alias("day"), F.col("rating").cast("double").alias("r"))
                .filter(F.col("day").isNotNull()).groupBy("day")
                .agg(F.count(F.lit(1)).alias("reviews"), F.avg("r").alias("mean_rating")))
    assert rows(resumed.collect()) == rows(expected.collect())


def test_unique_reviews_resume(spark, scratch_dir):
    reviews, resumed, again = _run_twice(spark, scratch_dir, st.run_unique_reviews)
    assert rows(resumed.collect()) == rows(reviews.distinct().collect()) == rows(again.collect())


def test_ingest_resumes_and_divides_all_reviews(spark, scratch_dir):
    reviews, resumed, again = _run_twice(spark, scratch_dir, st.run_ingest)
    distinct = reviews.distinct().withColumn("ts", parse_review_date(F.col("date")))
    complete = F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("recipe_id").isNotNull() & F.col("rating").isNotNull()
    usable = distinct.where(complete).select(
        "user_id", "recipe_id", "ts", "rating", "review", F.date_format("ts", "yyyy-MM").alias("month"))
    assert rows(resumed.collect()) == rows(usable.collect()) == rows(again.collect())
    quarantine = read_quarantine(spark, os.path.join(scratch_dir, "work", "output"))
    assert rows(quarantine.drop("failing").collect()) == rows(distinct.where(~complete).drop("ts").collect())
    for r in quarantine.collect():
        assert r["failing"] == [c for c in ("user_id", "recipe_id", "date", "rating") if r[c] is None or c == "date" and c in r["failing"]]
        assert r["failing"]


def test_one_file_and_a_folder_of_part_files_give_the_same(spark, scratch_dir):
    odd = str(data_dir() / "odd")
    spark.read.schema(INTERACTIONS_SCHEMA).parquet(odd + "/interactions.parquet").repartition(3).write.parquet(
        os.path.join(scratch_dir, "interactions.parquet"))
    for job in (st.streaming_recipe_counts, st.streaming_daily_reviews, st.streaming_unique_reviews):
        whole = rows(job(spark, odd).collect())
        assert whole and whole == rows(job(spark, scratch_dir).collect())
