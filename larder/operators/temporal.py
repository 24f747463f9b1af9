"""Time-based views of reviews: complete events, lifetimes and trajectories.

Popularity is long-tailed: one recipe can hold a tenth of all reviews. Every
window here therefore runs on reviews already reduced to one row per
``(recipe_id, ts)`` or ``(recipe_id, days)`` by a partially combined aggregate,
never on one row per review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.dates import parse_review_date
from larder.operators.joins import heavy_keys, skew_split_left_join


def complete_events(interactions: DataFrame, date_column: str = "date") -> DataFrame:
    """Reviews with a valid date and a rating: ``(user_id, recipe_id, ts, rating)``.

    A valid date is a trimmed ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` naming a
    real day and time; it becomes a ``timestamp_ntz``. Repeats stay.
    """
    ts = parse_review_date(F.col(date_column).cast("string"))
    rating = F.col("rating").cast("double")
    return (interactions.select(F.col("user_id").cast("bigint").alias("user_id"),
                                F.col("recipe_id").cast("bigint").alias("recipe_id"),
                                ts.alias("ts"), F.when(~F.isnan(rating), rating).alias("rating"))
            .filter(F.col("ts").isNotNull() & F.col("rating").isNotNull()))


def whole_days(start, end):
    """Whole days elapsed from ``start`` to ``end`` (23:00 to 01:00 is 0)."""
    return F.timestamp_diff("DAY", start, end)


def lifetime_stats(events: DataFrame) -> DataFrame:
    """Per recipe: first and last review, whole days between, count, mean
    rating and reviews per day (``count / max(days, 1)``)."""
    stats = (events.filter(F.col("recipe_id").isNotNull()).groupBy("recipe_id")
             .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                  F.count(F.lit(1)).alias("interactions"), F.avg("rating").alias("mean_rating")))
    days = whole_days(F.col("first_ts"), F.col("last_ts"))
    return stats.select("recipe_id", "first_ts", "last_ts", days.alias("lifetime_days"), "interactions",
                        "mean_rating",
                        (F.col("interactions") / F.greatest(days, F.lit(1))).alias("per_day"))


def first_reviews(events: DataFrame) -> DataFrame:
    """``(recipe_id, first_ts, n)``: each recipe's first review and number of reviews."""
    return events.filter(F.col("recipe_id").isNotNull()).groupBy("recipe_id").agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n"))


def days_since_start(events: DataFrame, starts: DataFrame) -> DataFrame:
    """Every complete review with ``days`` since its recipe's first review.

    ``starts`` are the :func:`first_reviews`. They are joined back with the rows
    of heavy recipes spread over several tasks.
    """
    ev = events.filter(F.col("recipe_id").isNotNull()).select("recipe_id", "ts", "rating")
    heavy = heavy_keys(starts.select("recipe_id", "n"), "recipe_id")
    joined = skew_split_left_join(ev, starts.select("recipe_id", "first_ts"), "recipe_id", heavy)
    return joined.select("recipe_id", "ts", "rating", whole_days(F.col("first_ts"), F.col("ts")).alias("days"))


def daily_totals(events: DataFrame) -> DataFrame:
    """Complete reviews reduced to ``(recipe_id, days, n, rating_sum)``.

    ``days`` count from the recipe's first review, which is found among the
    reviews already grouped by time: one scan, and no join.
    """
    grouped = (events.filter(F.col("recipe_id").isNotNull()).groupBy("recipe_id", "ts")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum")))
    first = F.min("ts").over(Window.partitionBy("recipe_id"))
    return (grouped.select("recipe_id", whole_days(first, F.col("ts")).alias("days"), "n", "rating_sum")
            .groupBy("recipe_id", "days").agg(F.sum("n").alias("n"), F.sum("rating_sum").alias("rating_sum")))


def cumulative_trajectory(daily: DataFrame) -> DataFrame:
    """Running review count and mean rating per recipe and observed day.

    Every review of day ``d`` counts towards day ``d``. The running sums run
    over the :func:`daily_totals`, so the window sees one row per recipe and day.
    """
    return _running(daily).drop("n")


def _running(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("recipe_id").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum("n").over(w)
    return daily.select("recipe_id", "days", n.alias("cumulative_interactions"),
                        (F.sum("rating_sum").over(w) / n).alias("cumulative_avg_rating"), "n")


def sample_trajectory(daily: DataFrame, interval_days: int = 7) -> DataFrame:
    """One trajectory point per recipe and ``interval_days`` period.

    ``period = days div interval``; the point is the observed day nearest the
    middle of the period's smallest and largest observed day (the earlier day
    on a tie), carrying the cumulative figures of that day, which count every
    review, sampled or not. Empty periods are absent. An interval of 1 samples
    nothing: every review is a point, with the figures of its day.
    """
    if interval_days < 1:
        raise ValueError("interval_days must be at least 1")
    points = _running(daily).withColumn("period", F.floor(F.col("days") / F.lit(interval_days)).cast("bigint"))
    columns = ["recipe_id", "period", "days", "cumulative_interactions", "cumulative_avg_rating"]
    if interval_days == 1:
        return points.select(*columns, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_copy")).drop("_copy")
    span = Window.partitionBy("recipe_id", "period")
    middle = (F.min("days").over(span) + F.max("days").over(span)) / F.lit(2.0)
    pick = span.orderBy("_dist", "days")
    return (points.withColumn("_dist", F.abs(F.col("days") - middle))
            .withColumn("_r", F.row_number().over(pick)).filter(F.col("_r") == 1).select(*columns))


def events_for_recipes(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``events`` whose ``recipe_id`` is among ``ids`` (a key list).

    Duplicated ids never duplicate rows (a semi-join).
    """
    return events.join(ids.select("recipe_id"), "recipe_id", "left_semi").select(*events.columns)


def busiest_recipe(daily: DataFrame) -> DataFrame:
    """One row ``(recipe_id)``: the recipe with the most reviews, smaller id on ties."""
    counts = daily.groupBy("recipe_id").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "recipe_id").limit(1).select("recipe_id")
