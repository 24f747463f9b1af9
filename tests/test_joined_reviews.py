"""Reviews beside the refreshed catalogue, and the report of one joined table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.operators.joins import heavy_keys, left_join_all_columns, skew_split_left_join
from larder.plans import popularity, uploads
from tests.conftest import data_dir, rows


def test_clashing_columns_get_a_suffix_and_heavy_keys_keep_their_rows(spark):
    left = spark.createDataFrame([(1, "a", "x")] * 50 + [(2, "b", "y"), (None, "c", "z"), (9, "d", "w")],
                                 "k long, name string, name_r string")
    right = spark.createDataFrame([("A", 1, 5), ("B", 2, 6)], "name string, k long, `a.b` long")
    counts = left.where("k is not null").groupBy("k").agg(F.count("*").alias("n"))
    got = left_join_all_columns(left, right, "k", heavy_keys(counts, "k"))
    assert got.columns == ["k", "name", "name_r", "name_r_r", "a.b"]
    assert rows(got.collect()) == rows([(1, "a", "x", "A", 5)] * 50 + [
        (2, "b", "y", "B", 6), (None, "c", "z", None, None), (9, "d", "w", None, None)])


def test_a_second_join_by_the_same_key_leaves_the_rows_in_place(spark):
    left = spark.createDataFrame([(1, n) for n in range(50)] + [(2, 0), (None, 1), (None, 1), (9, 2)], "k long, v long")
    first = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k long, x string")
    second = spark.createDataFrame([(1, "d"), (9, "e"), (None, "f")], "k long, x string")
    heavy = heavy_keys(left.where("k is not null").groupBy("k").agg(F.count("*").alias("n")), "k")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for dimensions too large to broadcast
    try:
        once = skew_split_left_join(left, first, "k", heavy, keep_salt=True)
        twice = left_join_all_columns(once, second, "k", heavy, salted=True)
        plan = twice._jdf.queryExecution().executedPlan().toString()
        got = rows(twice.collect())
    finally:
        spark.conf.set(threshold, before)
    assert twice.columns == ["k", "v", "x", "x_r"]
    assert got == rows(left.join(first, "k", "left").join(second.toDF("k", "x_r"), "k", "left").collect())
    assert sum("Exchange hashpartitioning(k#" in line and "_salt#" in line for line in plan.splitlines()) == 3  # one a table


def test_refreshed_reviews_equal_a_plain_join(spark):
    folder = str(data_dir() / "odd")
    got = popularity.refreshed_interactions(spark, folder)
    assert got.columns[8:12] == ["n_ingredients", "name_r", "minutes_r", "contributor_id"]
    right = uploads.upsert_recipe_uploads(spark, folder)
    right = right.toDF(*[f"new_{c}" for c in right.columns])
    left = popularity.enrich_interactions(spark, folder)
    want = left.join(right, F.col("recipe_id") == F.col("new_id"), "left").drop("new_id")
    assert rows(got.collect()) == rows(want.collect())


def test_one_joined_table_gives_the_report_of_two(spark, scratch_dir):
    folder = str(data_dir() / "odd")
    joined = popularity.enrich_interactions(spark, folder)
    got = popularity.report_of_joined_reviews(joined, f"{scratch_dir}/report")
    assert rows(got.collect()) == rows(popularity.recipe_popularity_report(spark, folder).collect())


def test_item_counts_come_from_the_list(spark, scratch_dir):
    # Invented for the test.
    reviews = spark.createDataFrame([(7, 5, 10, 3, "['salt', 'thyme, dried']"), (7, 3, 10, 3, "['salt', 'thyme, dried']"),
                                     (8, 4, None, 2, "[]"), (None, 4, 1, 2, None)],
                                    "recipe_id long, rating int, minutes int, n_steps int, ingredients string")
    got = {r["recipe_id"]: r for r in popularity.report_of_joined_reviews(reviews, f"{scratch_dir}/report").collect()}
    assert {key: (r["interaction_count"], r["avg_rating"], r["n_ingredients"]) for key, r in got.items()} == {
        7: (2, 4.0, 3.0), 8: (1, 4.0, 0.0)}
    with pytest.raises(KeyError):
        popularity.report_of_joined_reviews(reviews.drop("ingredients"), f"{scratch_dir}/other")
