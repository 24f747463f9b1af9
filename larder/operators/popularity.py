"""Per-recipe popularity: aggregate, segments, rankings and scatter views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.stats import approx_quantiles, exact_quantiles, with_scalars
from larder.operators.prepare import FEATURES

SEGMENTS = ["Low", "Medium", "High", "Viral"]
SEGMENT_QUANTILES = [0.25, 0.75, 0.95]
AGGREGATE_COLUMNS = ["recipe_id", "interaction_count", "avg_rating"] + FEATURES


def _weighted_mean(c: str) -> F.Column:
    return F.sum(F.col(c) * F.col("n")) / F.sum(F.when(F.col(c).isNotNull(), F.col("n")))


def recipe_aggregate(groups: DataFrame) -> DataFrame:
    """Per recipe: review count, mean rating and mean features.

    Input: weighted review groups joined to features (``n`` rows each), as
    made by :func:`larder.operators.prepare.joined_groups`, possibly filtered.
    Null keys are dropped; means skip nulls and are null when nothing is left.
    """
    return (groups.filter(F.col("recipe_id").isNotNull())
            .groupBy("recipe_id")
            .agg(F.sum("n").cast("bigint").alias("interaction_count"),
                 _weighted_mean("rating").alias("avg_rating"),
                 *[_weighted_mean(f).alias(f) for f in FEATURES]))


def segment_thresholds(agg: DataFrame) -> DataFrame:
    """One row: ``low_max``, ``medium_max``, ``high_max`` = exact P25, P75, P95
    of ``interaction_count``."""
    q = exact_quantiles("interaction_count", SEGMENT_QUANTILES)
    return agg.select(q.alias("q")).select(
        F.col("q")[0].alias("low_max"), F.col("q")[1].alias("medium_max"), F.col("q")[2].alias("high_max"))


def approx_segment_thresholds(agg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Like :func:`segment_thresholds` with a bounded-memory sketch, for
    catalogues whose count distribution is too wide for exact quantiles."""
    q = approx_quantiles("interaction_count", SEGMENT_QUANTILES, accuracy)
    return agg.select(q.alias("q")).select(
        F.col("q")[0].cast("double").alias("low_max"), F.col("q")[1].cast("double").alias("medium_max"),
        F.col("q")[2].cast("double").alias("high_max"))


def popularity_segments(agg: DataFrame) -> DataFrame:
    """Adds ``popularity_segment``: Low <= P25 < Medium <= P75 < High <= P95 < Viral.

    Thresholds come from the frame itself as a scalar subquery, so equal
    counts always share a segment.
    """
    t = segment_thresholds(agg).select(F.struct("low_max", "medium_max", "high_max")).scalar()
    n = F.col("interaction_count")
    segment = (F.when(n <= t["low_max"], "Low").when(n <= t["medium_max"], "Medium")
               .when(n <= t["high_max"], "High").otherwise("Viral"))
    return agg.withColumn("popularity_segment", segment)


def segment_stats(seg: DataFrame) -> DataFrame:
    """Per segment: recipes and the spread of counts and mean ratings."""
    return seg.groupBy("popularity_segment").agg(
        F.count(F.lit(1)).alias("recipes"),
        F.bround(F.avg("interaction_count"), 2).alias("mean_count"),
        F.min("interaction_count").alias("min_count"), F.max("interaction_count").alias("max_count"),
        F.bround(F.avg("avg_rating"), 2).alias("mean_rating"),
        F.bround(F.stddev_samp("avg_rating"), 2).alias("std_rating"),
        F.count("avg_rating").alias("rated"))


def segment_distribution(seg: DataFrame) -> DataFrame:
    """Always four rows: recipes and share per segment and its count range."""
    spark = seg.sparkSession
    labels = spark.createDataFrame([(s, i) for i, s in enumerate(SEGMENTS)], "popularity_segment string, _o int")
    counts = seg.groupBy("popularity_segment").agg(F.count(F.lit(1)).alias("recipes"))
    total = seg.select(F.count(F.lit(1))).scalar()
    t = segment_thresholds(seg).select(F.struct("low_max", "medium_max", "high_max")).scalar()
    lo, mid, hi = (F.floor(t["low_max"]).cast("bigint"), F.floor(t["medium_max"]).cast("bigint"),
                   F.floor(t["high_max"]).cast("bigint"))
    o = F.col("_o")
    range_low = F.when(o == 0, F.lit(1).cast("bigint")).when(o == 1, lo + 1).when(o == 2, mid + 1).otherwise(hi + 1)
    range_high = F.when(o == 0, lo).when(o == 1, mid).when(o == 2, hi)
    recipes = F.coalesce(F.col("recipes"), F.lit(0)).cast("bigint")
    return (labels.join(F.broadcast(counts), "popularity_segment", "left")
            .select("popularity_segment", recipes.alias("recipes"),
                    F.coalesce(F.try_divide(F.lit(100.0) * recipes, total), F.lit(0.0)).alias("share_pct"),
                    range_low.alias("range_low"), range_high.cast("bigint").alias("range_high"), "_o")
            .orderBy("_o").drop("_o"))


def segment_box_stats(seg: DataFrame, value: str = "avg_rating", whisker: float = 1.5) -> DataFrame:
    """Box-plot figures of ``value`` per segment (non-null values only).

    Quartiles per segment come from one grouped exact ``percentile``; the
    whiskers and outlier counts from a second grouped pass over the values
    joined to their segment's quartiles. That table has one row per segment,
    four in all, and is broadcast.
    """
    vals = seg.select("popularity_segment", F.col(value).alias("v")).filter(F.col("v").isNotNull())
    qs = vals.groupBy("popularity_segment").agg(exact_quantiles("v", [0.25, 0.5, 0.75]).alias("q"), F.count("v").alias("n"))
    qs = qs.select("popularity_segment", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                   F.col("q")[2].alias("q3"))
    lo = F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1"))
    joined = vals.join(F.broadcast(qs), "popularity_segment")
    box = ["n", "q1", "median", "q3"]
    figures = joined.groupBy("popularity_segment", *box).agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"))
    return figures.select("popularity_segment", *box, "whisker_low", "whisker_high", "outliers")


def count_distribution(agg: DataFrame, max_count: int = 30) -> DataFrame:
    """Recipes per ``interaction_count`` value, for values up to ``max_count``."""
    return (agg.filter(F.col("interaction_count") <= max_count)
            .groupBy("interaction_count").agg(F.count(F.lit(1)).alias("recipes")))


def histogram(df: DataFrame, x: str, y: str | None = None, n_bins: int = 20) -> DataFrame:
    """Equal-width, right-closed histogram of ``x`` (rows null in x or y dropped).

    Bin ``b`` holds values in ``(lo + b*w, lo + (b+1)*w]`` and bin 0 also
    holds ``lo``: a value's bin is the number of interior edges strictly below
    it. Empty bins are absent; a constant column gives one bin 0 centred on lo.
    """
    rows = df.filter(F.col(x).isNotNull())
    if y is not None:
        rows = rows.filter(F.col(y).isNotNull())
    rng = rows.select(F.struct(F.min(x).cast("double").alias("lo"), F.max(x).cast("double").alias("hi"))).scalar()
    rows = with_scalars(rows.select(F.col(x).cast("double").alias("_x")), _lo=rng["lo"],
                        _w=(rng["hi"] - rng["lo"]) / F.lit(float(n_bins)))
    edges = F.transform(F.array(*[F.lit(i) for i in range(1, n_bins)]), lambda i: F.col("_lo") + i * F.col("_w"))
    b = F.size(F.filter(edges, lambda e: e < F.col("_x"))).cast("int")
    return (rows.groupBy(b.alias("bin"), "_lo", "_w").agg(F.count(F.lit(1)).alias("rows"))
            .select("bin", (F.col("_lo") + (F.col("bin") + F.lit(0.5)) * F.col("_w")).alias("center"), "rows"))


def top_recipes(agg: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most reviewed recipes, ties by smaller id, ranked from 1."""
    top = agg.orderBy(F.desc("interaction_count"), "recipe_id").limit(n)
    w = Window.orderBy(F.desc("interaction_count"), "recipe_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *AGGREGATE_COLUMNS)


def recipe_names(recipes: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``(recipe_id, name)`` with one row per id (copies of a recipe are equal).

    With ``ids`` the recipes are first semi-joined to that key list, so only
    those rows are grouped.
    """
    r = recipes.select(F.col("id").alias("recipe_id"), "name").filter(F.col("recipe_id").isNotNull())
    if ids is not None:
        r = r.join(ids.select("recipe_id"), "recipe_id", "left_semi")
    return r.groupBy("recipe_id").agg(F.max("name").alias("name"))


def attach_names(agg: DataFrame, recipes: DataFrame) -> DataFrame:
    """Adds each recipe's ``name`` (null when unknown) to a per-recipe table."""
    return agg.select("recipe_id", "interaction_count", "avg_rating").join(
        recipe_names(recipes), "recipe_id", "left")


def top_viral(seg: DataFrame, recipes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most reviewed Viral recipes with names, ranked from 1."""
    top = (seg.filter(F.col("popularity_segment") == "Viral")
           .orderBy(F.desc("interaction_count"), "recipe_id").limit(n)
           .select("recipe_id", "interaction_count", "avg_rating"))
    named = top.join(recipe_names(recipes, top), "recipe_id", "left")
    w = Window.orderBy(F.desc("interaction_count"), "recipe_id")
    return named.select(F.row_number().over(w).cast("int").alias("rank"), "recipe_id", "interaction_count",
                        "avg_rating", "name")


def leaderboard_totals(top: DataFrame) -> DataFrame:
    """One row over a leaderboard: largest count, summed count, mean rating."""
    return top.agg(F.max("interaction_count").alias("max_count"),
                   F.coalesce(F.sum("interaction_count"), F.lit(0)).cast("bigint").alias("total_count"),
                   F.avg("avg_rating").alias("mean_rating"))


def viral_leaderboard(top: DataFrame, events: DataFrame) -> DataFrame:
    """Re-rank a leaderboard by complete raw reviews (valid date and rating).

    ``events`` are the complete reviews (:func:`larder.operators.temporal.complete_events`);
    the leaderboard is at most a few rows, so it is broadcast into a semi-join
    and the fallback test is a window over those few rows. Recipes without
    complete reviews drop out; when all do, the leaderboard's own figures are
    ranked instead.
    """
    ids = top.select("recipe_id")
    recount = (events.join(F.broadcast(ids), "recipe_id", "left_semi").groupBy("recipe_id")
               .agg(F.count(F.lit(1)).alias("valid_count"), F.avg("rating").alias("valid_avg_rating")))
    joined = top.join(F.broadcast(recount), "recipe_id", "left")
    any_valid = F.max(F.col("valid_count").isNotNull()).over(Window.partitionBy())
    rows = (joined.withColumn("_any", F.coalesce(any_valid, F.lit(False)))
            .filter(F.col("valid_count").isNotNull() | ~F.col("_any"))
            .select("recipe_id",
                    F.when(F.col("_any"), F.col("valid_count")).otherwise(F.col("interaction_count")).alias("valid_count"),
                    F.when(F.col("_any"), F.col("valid_avg_rating")).otherwise(F.col("avg_rating")).alias("valid_avg_rating"),
                    "name"))
    w = Window.orderBy(F.desc("valid_count"), "recipe_id")
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "recipe_id", "valid_count",
                       "valid_avg_rating", "name")


def min_interactions(agg: DataFrame, m: int = 5) -> DataFrame:
    """Recipes with at least ``m`` reviews; every row when ``m <= 1``."""
    return agg if m <= 1 else agg.filter(F.col("interaction_count") >= m)


def popularity_vs_rating(agg: DataFrame, m: int = 1) -> DataFrame:
    """``(recipe_id, interaction_count, avg_rating)``; null ratings stay."""
    if "avg_rating" not in agg.columns:
        raise ValueError("no rating column")
    return min_interactions(agg, m).select("recipe_id", "interaction_count", "avg_rating")


def _check_feature(agg: DataFrame, feature: str) -> None:
    if feature not in FEATURES or feature not in agg.columns:
        raise ValueError(f"feature must be one of {FEATURES} and present, got {feature!r}")


def rating_vs_feature(agg: DataFrame, feature: str = "minutes", m: int = 1) -> DataFrame:
    """Recipes with both the feature and a mean rating known."""
    _check_feature(agg, feature)
    return (min_interactions(agg, m).filter(F.col(feature).isNotNull() & F.col("avg_rating").isNotNull())
            .select("recipe_id", "interaction_count", feature, "avg_rating"))


def popularity_vs_feature(agg: DataFrame, feature: str = "n_steps", m: int = 1) -> DataFrame:
    """Recipes with the feature known: review count against the feature."""
    _check_feature(agg, feature)
    return (min_interactions(agg, m).filter(F.col(feature).isNotNull())
            .select("recipe_id", "interaction_count", feature))


def feature_with_rating(agg: DataFrame, feature: str = "n_ingredients", m: int = 1) -> DataFrame:
    """Recipes with the feature known, with their (nullable) mean rating.

    The scatter and the rating view both come from the same aggregate, so the
    left join of one onto the other reduces to a projection.
    """
    _check_feature(agg, feature)
    return (min_interactions(agg, m).filter(F.col(feature).isNotNull())
            .select("recipe_id", "interaction_count", feature, "avg_rating"))
