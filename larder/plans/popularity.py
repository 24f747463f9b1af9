"""Popularity jobs: enriched reviews, outlier filters, per-recipe aggregates,
segments, leaderboards and the distributions behind the dashboard charts.

Per-recipe figures are computed from reviews pre-aggregated per
``(recipe_id, rating)`` (see :func:`larder.operators.prepare.review_groups`):
the outlier statistics, the filter and the aggregate all give the same
result as on the joined review rows, while the join and every shuffle carry
a few rows per recipe, and the most reviewed recipe costs one row per task
instead of a tenth of the table. Jobs that must return review rows use the
row-level join, whose heavy keys are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import categories as cat
from larder.operators import popularity as pop
from larder.operators import prepare as prep
from larder.operators import uploads as up
from larder.operators.correlation import correlations
from larder.operators.joins import heavy_keys, left_join_all_columns
from larder.operators.temporal import complete_events
from larder.plans.common import interactions, log, output_table, recipe_upload, recipes
from larder.sources.written import write_once, write_table

IQR_K = 1.5
DASHBOARD_IQR_K = 10.0
ZSCORE_K = 3.0


def joined_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Review groups ``(recipe_id, rating, n)`` joined to recipe features.

    The outlier statistics, the filter, the aggregate, the segment
    thresholds and the heavy-key test all read it, and it holds a few rows
    per recipe whatever the number of reviews. Each job computes it once.
    """
    return write_once(prep.joined_groups(interactions(spark, folder), recipes(spark, folder)))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The recipe table in the analysis schema (key ``recipe_id``, double features)."""
    return prep.conform_schema(recipes(spark, folder))


def _enriched(spark: SparkSession, folder: str, groups: DataFrame, keep_salt: bool = False) -> DataFrame:
    counts = groups.filter(F.col("recipe_id").isNotNull()).groupBy("recipe_id").agg(F.sum("n").alias("n"))
    return prep.enrich_interactions(interactions(spark, folder), recipes(spark, folder), counts=counts, keep_salt=keep_salt)


def enrich_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every review joined to its recipe's name and features, no filter."""
    return _enriched(spark, folder, joined_groups(spark, folder))


def filtered_reviews(spark: SparkSession, folder: str, rule: prep.OutlierRule) -> DataFrame:
    """Enriched reviews kept by ``rule``; bounds come from the grouped form."""
    groups = joined_groups(spark, folder)
    return prep.filter_outliers(_enriched(spark, folder, groups), groups, rule)


def refreshed_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every enriched review beside its recipe as it stands after the uploads.

    Refreshed values whose name the review has already end in ``_r``. A review of
    a recipe that only an upload added has no values but the refreshed ones.
    """
    uploads, groups = up.clean_uploads(up.validated_uploads(recipe_upload(spark, folder))), joined_groups(spark, folder)
    refreshed = up.upsert_recipes(recipes(spark, folder), uploads).withColumnRenamed("id", "recipe_id")
    counts = groups.where("recipe_id is not null").groupBy("recipe_id").agg(F.sum("n").alias("n"))
    reviews = _enriched(spark, folder, groups, keep_salt=True)  # both joins deal the reviews alike, so these move once
    return left_join_all_columns(reviews, refreshed, "recipe_id", heavy_keys(counts, "recipe_id"), salted=True)


def drop_outliers_iqr(spark: SparkSession, folder: str, k: float = DASHBOARD_IQR_K) -> DataFrame:
    """Enriched reviews with the quartile filter at the dashboard's default k = 10."""
    return filtered_reviews(spark, folder, prep.OutlierRule("iqr", k))


def drop_outliers_zscore(spark: SparkSession, folder: str, k: float = ZSCORE_K) -> DataFrame:
    """Enriched reviews with rows more than k sample deviations from a feature's mean removed."""
    return filtered_reviews(spark, folder, prep.OutlierRule("zscore", k))


def outlier_report(spark: SparkSession, folder: str, k: float = IQR_K) -> DataFrame:
    """Rows before and after the quartile filter, features used and share kept."""
    return prep.outlier_report(joined_groups(spark, folder), prep.OutlierRule("iqr", k))


def prepare_interactions(spark: SparkSession, folder: str, k: float = IQR_K) -> DataFrame:
    """The enriched, outlier-filtered review fact, written as a table.

    The table and a one-row filter report are written under the work folder.
    Returns the rows read back from the written table.
    """
    rule = prep.OutlierRule("iqr", k)
    groups = joined_groups(spark, folder)
    kept = prep.filter_outliers(_enriched(spark, folder, groups), groups, rule)
    _write_filter_report(spark, folder, "prepare_interactions", groups, rule)
    return write_table(kept, output_table(spark, folder, "prepare_interactions", "enriched"))


def _write_filter_report(spark: SparkSession, folder: str, job: str, groups: DataFrame, rule: prep.OutlierRule) -> None:
    """Write the rows before and after the outlier filter as a one-row table."""
    table = output_table(spark, folder, job, "filter_report")
    write_table(prep.outlier_report(groups, rule), table)
    log.info("%s: filter report written to %s", job, table)


PREVIEW_ORDER = ["recipe_id", "user_id", "date", "rating", "review"]


def enriched_preview(spark: SparkSession, folder: str, n: int = 20, k: float = IQR_K) -> DataFrame:
    """A repeatable first look at the prepared review fact: its first ``n`` rows.

    Rows kept by the quartile filter, ordered by recipe, user, date text,
    rating and review (nulls last); a top-k, so each task passes on at most
    ``n`` rows.
    """
    rule = prep.OutlierRule("iqr", k)
    groups = joined_groups(spark, folder)
    kept = prep.filter_outliers(_enriched(spark, folder, groups), groups, rule)
    return kept.orderBy(*[F.asc_nulls_last(c) for c in PREVIEW_ORDER]).limit(n)


def unfiltered_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Per recipe: review count, mean rating and mean features, no filter."""
    return pop.recipe_aggregate(joined_groups(spark, folder))


def filtered_aggregate(spark: SparkSession, folder: str, k: float = IQR_K) -> DataFrame:
    """The per-recipe aggregate after the quartile outlier filter."""
    kept = prep.filter_outlier_groups(joined_groups(spark, folder), prep.OutlierRule("iqr", k))
    return pop.recipe_aggregate(kept)


def recipe_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    return unfiltered_aggregate(spark, folder)


def materialize_recipe_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """The unfiltered aggregate, written as the job's table and read back.

    A rerun computes the rows again and replaces them. ``write_aggregate`` writes
    to any other path.
    """
    return write_aggregate(spark, folder, output_table(spark, folder, "materialize_recipe_aggregate", "recipe_aggregate"))


def write_aggregate(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Write the unfiltered aggregate as the table at ``path`` and read it back."""
    return write_table(unfiltered_aggregate(spark, folder), path)


def popularity_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity segment of every reviewed recipe, from the unfiltered aggregate."""
    seg = pop.popularity_segments(unfiltered_aggregate(spark, folder))
    return seg.select("recipe_id", "interaction_count", "popularity_segment")


def approx_segment_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Segment thresholds from a quantile sketch of the unfiltered aggregate."""
    return pop.approx_segment_thresholds(unfiltered_aggregate(spark, folder))


def viral_recipes_after_outliers(spark: SparkSession, folder: str, k: float = IQR_K) -> DataFrame:
    """Per recipe popularity and segment after the quartile outlier filter.

    The rows before and after the filter are written as a report table.
    """
    groups = joined_groups(spark, folder)
    rule = prep.OutlierRule("iqr", k)
    _write_filter_report(spark, folder, "viral_recipes_after_outliers", groups, rule)
    return pop.popularity_segments(pop.recipe_aggregate(prep.filter_outlier_groups(groups, rule)))


def segmented(spark: SparkSession, folder: str, k: float = IQR_K) -> DataFrame:
    """The filtered, segmented per-recipe table, for jobs that read it several
    times (statistics, leaderboards, the report)."""
    kept = prep.filter_outlier_groups(joined_groups(spark, folder), prep.OutlierRule("iqr", k))
    return write_once(pop.popularity_segments(pop.recipe_aggregate(kept)))


def segment_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return pop.segment_thresholds(filtered_aggregate(spark, folder))


def segment_stats(spark: SparkSession, folder: str) -> DataFrame:
    return pop.segment_stats(segmented(spark, folder))


def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return pop.segment_distribution(segmented(spark, folder))


def segment_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return pop.segment_box_stats(segmented(spark, folder))


def top_viral(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` most reviewed Viral recipes with names."""
    return write_once(pop.top_viral(segmented(spark, folder), recipes(spark, folder), n))


def leaderboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    return pop.leaderboard_totals(top_viral(spark, folder))


def viral_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The viral top ten re-ranked by their complete raw reviews."""
    return pop.viral_leaderboard(top_viral(spark, folder), complete_events(interactions(spark, folder)))


def top_recipes(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return pop.top_recipes(filtered_aggregate(spark, folder), n)


def attach_names(spark: SparkSession, folder: str) -> DataFrame:
    return pop.attach_names(filtered_aggregate(spark, folder), recipes(spark, folder))


def popularity_vs_rating(spark: SparkSession, folder: str) -> DataFrame:
    return pop.popularity_vs_rating(filtered_aggregate(spark, folder))


def rating_vs_feature(spark: SparkSession, folder: str, feature: str = "minutes") -> DataFrame:
    return pop.rating_vs_feature(filtered_aggregate(spark, folder), feature)


def popularity_vs_feature(spark: SparkSession, folder: str, feature: str = "n_steps") -> DataFrame:
    return pop.popularity_vs_feature(filtered_aggregate(spark, folder), feature)


def feature_with_rating(spark: SparkSession, folder: str, feature: str = "n_ingredients") -> DataFrame:
    return pop.feature_with_rating(filtered_aggregate(spark, folder), feature)


def min_interactions(spark: SparkSession, folder: str, m: int = 5) -> DataFrame:
    return pop.min_interactions(filtered_aggregate(spark, folder), m)


def count_distribution(spark: SparkSession, folder: str, max_count: int = 30) -> DataFrame:
    return pop.count_distribution(filtered_aggregate(spark, folder), max_count)


def minutes_histogram(spark: SparkSession, folder: str, n_bins: int = 20) -> DataFrame:
    """Right-closed equal-width histogram of mean minutes over rated recipes."""
    return pop.histogram(filtered_aggregate(spark, folder), "minutes", "avg_rating", n_bins)


# --- recipe categories ------------------------------------------------------


def complexity_category(spark: SparkSession, folder: str) -> DataFrame:
    return cat.add_complexity(unfiltered_aggregate(spark, folder)).select(
        "recipe_id", "complexity_score", "complexity_category")


def duration_category(spark: SparkSession, folder: str) -> DataFrame:
    return cat.add_duration(unfiltered_aggregate(spark, folder)).select("recipe_id", "minutes", "duration_category")


def efficiency_category(spark: SparkSession, folder: str) -> DataFrame:
    return cat.add_efficiency(unfiltered_aggregate(spark, folder)).select(
        "recipe_id", "efficiency_score", "efficiency_category")


def recipe_size_category(spark: SparkSession, folder: str) -> DataFrame:
    return cat.add_recipe_size(unfiltered_aggregate(spark, folder)).select(
        "recipe_id", "n_ingredients", "recipe_size_category")


def approx_efficiency_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return cat.approx_efficiency_thresholds(unfiltered_aggregate(spark, folder))


REPORT_COLUMNS = ["recipe_id", "interaction_count", "avg_rating", "minutes", "n_steps", "n_ingredients",
                  "popularity_segment", "complexity_score", "complexity_category", "duration_category",
                  "efficiency_score", "efficiency_category", "recipe_size_category"]


def popularity_report(spark: SparkSession, folder: str, k: float = IQR_K) -> DataFrame:
    """Filtered per-recipe popularity with its segment and four categories (lazy)."""
    return cat.add_categories(segmented(spark, folder, k)).select(*REPORT_COLUMNS)


def recipe_popularity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The popularity report, written as a table and read back."""
    table = output_table(spark, folder, "recipe_popularity_report", "report")
    return write_table(popularity_report(spark, folder), table)


def report_of_joined_reviews(reviews: DataFrame, table: str, k: float = IQR_K) -> DataFrame:
    """The popularity report of one table of reviews that carry their recipe's
    features, written to ``table``.

    Without ``n_ingredients`` the entries of the ingredient list are counted. The
    rows before and after the outlier filter are written beside the report.
    """
    groups, rule = write_once(prep.groups_of_joined(reviews)), prep.OutlierRule("iqr", k)
    write_table(prep.outlier_report(groups, rule), f"{table}_filter_report")
    log.info("popularity report: rows before and after the filter written to %s_filter_report", table)
    segments = write_once(pop.popularity_segments(pop.recipe_aggregate(prep.filter_outlier_groups(groups, rule))))
    return write_table(cat.add_categories(segments).select(*REPORT_COLUMNS), table)


def category_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Recipes and mean rating per label of every category and segment column."""
    return cat.category_insights(popularity_report(spark, folder))


CORRELATED = ["interaction_count", "avg_rating", "minutes", "n_steps", "n_ingredients"]


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How popularity, rating, time, steps and ingredients move together across recipes, outlier reviews left out."""
    return correlations(segmented(spark, folder), CORRELATED)
