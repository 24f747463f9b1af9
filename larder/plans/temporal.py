"""Time-based jobs: complete reviews, lifetimes, trajectories and watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import promotions as promo
from larder.operators import temporal as tm
from larder.operators.popularity import recipe_names
from larder.plans.common import interactions, log, output_table, recipes, watchlist
from larder.sources.written import write_once, write_table

WEEK = 7


def complete_events(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with a valid date and a rating, the date parsed to a timestamp."""
    return tm.complete_events(interactions(spark, folder))


def lifetime_stats(spark: SparkSession, folder: str) -> DataFrame:
    return tm.lifetime_stats(complete_events(spark, folder))


def days_since_start(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete review with the days since its recipe's first one."""
    events = complete_events(spark, folder)
    return tm.days_since_start(events, write_once(tm.first_reviews(events)))


def cumulative_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    return tm.cumulative_trajectory(tm.daily_totals(complete_events(spark, folder)))


def sample_trajectory(spark: SparkSession, folder: str, interval_days: int = WEEK) -> DataFrame:
    return tm.sample_trajectory(tm.daily_totals(complete_events(spark, folder)), interval_days)


def _watched(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct watchlist ids."""
    return watchlist(spark, folder).select("recipe_id").filter(F.col("recipe_id").isNotNull()).distinct()


def watchlist_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw review of a watched recipe, as stored."""
    return tm.events_for_recipes(interactions(spark, folder), _watched(spark, folder))


def watchlist_trajectory(spark: SparkSession, folder: str, interval_days: int = WEEK) -> DataFrame:
    """Weekly sampled trajectories of the watched recipes, from their own reviews only."""
    events = tm.events_for_recipes(complete_events(spark, folder), _watched(spark, folder))
    return tm.sample_trajectory(tm.daily_totals(events), interval_days)


def selected_recipe_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct watched id: raw review count (0 if none), mean rating and name."""
    ids = _watched(spark, folder)
    reviews = tm.events_for_recipes(interactions(spark, folder), ids)
    stats = reviews.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("raw_count"),
                                            F.avg(F.col("rating").cast("double")).alias("mean_rating"))
    names = recipe_names(recipes(spark, folder), ids)
    return (ids.join(stats, "recipe_id", "left").join(names, "recipe_id", "left")
            .select("recipe_id", F.coalesce("raw_count", F.lit(0)).cast("bigint").alias("raw_count"),
                    "mean_rating", "name"))


def hot_recipe_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cumulative trajectory of the recipe with the most complete reviews.

    The reviews are read once; the recipe is picked from their daily totals.
    """
    daily = write_once(tm.daily_totals(complete_events(spark, folder)))
    return tm.cumulative_trajectory(tm.events_for_recipes(daily, tm.busiest_recipe(daily)))


def promotion_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and mean rating on each promotion's days and on equally many days before.

    Promotions without a recipe or a proper period are written to a table of their own.
    """
    usable, unusable = promo.split_promotions(spark.read.schema(
        "promotion_id bigint, recipe_id bigint, starts_on date, ends_on date, place string").parquet(
        f"{folder}/promotions.parquet"))
    rejected = output_table(spark, folder, "promotion_effect", "unusable")
    write_table(unusable, rejected)
    log.info("promotion_effect: unusable promotions written to %s", rejected)
    return promo.promotion_effect(usable, complete_events(spark, folder))
