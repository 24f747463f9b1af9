"""Popularity operators on small tables built in the test, with worked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.operators import categories as cat
from larder.operators import popularity as pop
from larder.operators import prepare as prep
from larder.operators.joins import heavy_keys, skew_split_left_join

REVIEWS = [(1, 4.5, 101), (1, 4.0, 102), (2, 3.5, 103), (2, 4.0, 104), (3, 5.0, 105), (3, 4.5, 106),
           (4, 2.0, 107), (5, 3.0, 108)]
RECIPES = [(1, "Recipe A", 30, 5, 8), (2, "Recipe B", 45, 8, 12), (3, "Recipe C", 15, 3, 5),
           (4, "Recipe D", 120, 15, 20), (5, "Recipe E", 60, 10, 15)]


@pytest.fixture
def tables(spark):
    reviews = spark.createDataFrame(REVIEWS, "recipe_id bigint, rating double, user_id bigint")
    recipes = spark.createDataFrame(RECIPES, "id bigint, name string, minutes bigint, n_steps bigint, n_ingredients bigint")
    return reviews, recipes


def test_unfiltered_aggregate_and_labels(tables):
    reviews, recipes = tables
    groups = prep.joined_groups(reviews, recipes)
    agg = pop.recipe_aggregate(groups)
    report = cat.add_categories(pop.popularity_segments(agg))
    got = {r["recipe_id"]: r for r in report.collect()}
    assert sum(r["interaction_count"] for r in got.values()) == 8
    expected = {
        1: (2, 4.25, "Medium", 9.0, "Simple", "Normal", "Medium Efficiency", "Standard"),
        2: (2, 3.75, "Medium", 14.0, "Moderate", "Normal", "Medium Efficiency", "Rich"),
        3: (2, 4.75, "Medium", 5.5, "Simple", "Express", "High Efficiency", "Minimal"),
        4: (1, 2.0, "Low", 25.0, "Complex", "Long", "Low Efficiency", "Elaborate"),
        5: (1, 3.0, "Low", 17.5, "Complex", "Long", "Low Efficiency", "Rich"),
    }
    for rid, (n, rating, seg, score, cx, dur, eff, size) in expected.items():
        r = got[rid]
        assert (r["interaction_count"], r["avg_rating"], r["popularity_segment"], r["complexity_score"],
                r["complexity_category"], r["duration_category"], r["efficiency_category"],
                r["recipe_size_category"]) == (n, pytest.approx(rating), seg, score, cx, dur, eff, size)
    t = pop.segment_thresholds(agg).first()
    assert (t["low_max"], t["medium_max"], t["high_max"]) == (1.0, 2.0, 2.0)


def test_iqr_filter_drops_the_outlier_row(tables):
    reviews, recipes = tables
    groups = prep.joined_groups(reviews, recipes)
    kept = prep.filter_outlier_groups(groups, prep.OutlierRule("iqr", 1.5))
    agg = {r["recipe_id"]: r["interaction_count"] for r in pop.recipe_aggregate(kept).collect()}
    assert agg == {1: 2, 2: 2, 3: 2, 5: 1}
    report = prep.outlier_report(groups, prep.OutlierRule("iqr", 1.5)).first()
    assert (report["original_rows"], report["outliers_removed"], report["final_rows"]) == (8, 1, 7)
    assert report["features_processed"] == ["minutes", "n_steps", "n_ingredients", "rating"]
    rows = prep.enrich_interactions(reviews.withColumn("date", F.lit("2020-01-01")).withColumn("review", F.lit(None)),
                                    recipes)
    assert rows.count() == 8
    assert prep.filter_outliers(rows, groups, prep.OutlierRule("iqr", 1.5)).count() == 7


def test_larger_k_keeps_a_superset(tables):
    reviews, recipes = tables
    groups = prep.joined_groups(reviews, recipes)
    sizes = [prep.filter_outlier_groups(groups, prep.OutlierRule("iqr", k)).agg(F.sum("n")).first()[0]
             for k in (0.0, 0.5, 1.5, 10.0)]
    assert sizes == sorted(sizes)


def test_zero_spread_and_unknown_methods(spark):
    reviews = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, 5.0)], "recipe_id bigint, rating double")
    recipes = spark.createDataFrame([(1, 10, 2, 3), (2, 10, 2, 3)], "id bigint, minutes bigint, n_steps bigint, n_ingredients bigint")
    groups = prep.joined_groups(reviews, recipes)
    for rule in (prep.OutlierRule("zscore", 3.0), prep.OutlierRule("none"), prep.OutlierRule("other")):
        assert prep.filter_outlier_groups(groups, rule).agg(F.sum("n")).first()[0] == 3


def test_missing_key_and_empty_input(spark):
    bad = spark.createDataFrame([(1, 4.0)], "bad_column bigint, rating double")
    recipes = spark.createDataFrame([(1, 10)], "id bigint, minutes bigint")
    with pytest.raises(KeyError):
        prep.joined_groups(bad, recipes)
    empty = spark.createDataFrame([], "recipe_id bigint, rating double")
    assert pop.recipe_aggregate(prep.joined_groups(empty, recipes)).count() == 0


def test_duplicate_recipes_fan_out_and_null_keys(spark):
    reviews = spark.createDataFrame([(1, 4.0), (None, 3.0), (9, 5.0)], "recipe_id bigint, rating double")
    recipes = spark.createDataFrame([(1, 10), (1, 10)], "id bigint, minutes bigint")
    agg = {r["recipe_id"]: r for r in pop.recipe_aggregate(prep.joined_groups(reviews, recipes)).collect()}
    assert set(agg) == {1, 9}
    assert agg[1]["interaction_count"] == 2 and agg[1]["minutes"] == 10.0
    assert agg[9]["minutes"] is None


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0, 1.0), (5.0, 1.0), (10.0, 1.0), (3.0, None)], "x double, y double")
    got = sorted((r["bin"], r["center"], r["rows"]) for r in pop.histogram(df, "x", "y", 2).collect())
    assert got == [(0, 2.5, 2), (1, 7.5, 1)]
    constant = spark.createDataFrame([(4.0, 1.0), (4.0, 2.0)], "x double, y double")
    assert [tuple(r) for r in pop.histogram(constant, "x", "y", 20).collect()] == [(0, 4.0, 2)]


def test_feature_validation(tables):
    reviews, recipes = tables
    agg = pop.recipe_aggregate(prep.joined_groups(reviews, recipes))
    with pytest.raises(ValueError):
        pop.rating_vs_feature(agg, "calories")
    assert pop.min_interactions(agg, 1).count() == 5
    assert pop.min_interactions(agg, 2).count() == 3


def test_heavy_keys_are_split_off_exactly(spark):
    fact = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (None, 1)], "k bigint, v bigint")
    dim = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k bigint, name string")
    heavy = heavy_keys(fact.where("k is not null").groupBy("k").agg(F.count("*").alias("n")), "k", tasks=4)
    # 51 keyed rows over 4 tasks: a share is 12.75 rows, so key 1 (50 rows) gets 4 salts.
    assert [(r["k"], r["_salts"]) for r in heavy.collect()] == [(1, 4)]
    split = skew_split_left_join(fact, dim, "k", heavy)
    plain = fact.join(dim, "k", "left")
    assert sorted(map(tuple, split.select("k", "v", "name").collect()), key=repr) == \
        sorted(map(tuple, plain.select("k", "v", "name").collect()), key=repr)


def test_one_bin_holds_every_value(spark):
    got = pop.histogram(spark.createDataFrame([(1.0,), (3.0,), (5.0,), (None,)], "x double"), "x", n_bins=1)
    assert [tuple(r) for r in got.collect()] == [(0, 3.0, 3)]


def test_box_counts_values_beyond_the_whiskers(spark):
    rows = [("Low", v) for v in (1.0, 2.0, 3.0, 4.0, 50.0)] + [("High", None), ("High", 4.0)]
    got = pop.segment_box_stats(spark.createDataFrame(rows, "popularity_segment string, avg_rating double"))
    assert sorted(map(tuple, got.collect())) == [
        ("High", 1, 4.0, 4.0, 4.0, 4.0, 4.0, 0), ("Low", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)]


def test_leaderboard_counts_complete_reviews_or_keeps_its_own(spark):
    top = spark.createDataFrame([(1, 1, 9, 4.0, "soup"), (2, 2, 8, 3.0, "pie"), (3, 3, 7, 2.0, None)],
                                "rank int, recipe_id bigint, interaction_count bigint, avg_rating double, name string")
    events = spark.createDataFrame([(3, 5.0), (3, 4.0), (2, 1.0), (9, 1.0)], "recipe_id bigint, rating double")
    assert [tuple(r) for r in pop.viral_leaderboard(top, events).orderBy("rank").collect()] == [
        (1, 3, 2, 4.5, None), (2, 2, 1, 1.0, "pie")]
    assert [tuple(r) for r in pop.viral_leaderboard(top, events.limit(0)).orderBy("rank").collect()] == [
        (1, 1, 9, 4.0, "soup"), (2, 2, 8, 3.0, "pie"), (3, 3, 7, 2.0, None)]
