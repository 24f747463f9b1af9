"""Recipe categories: complexity, duration, efficiency and size labels.

Each labeller adds a score (where there is one) and a label to a per-recipe
table. Relative labels compare against exact interpolated percentiles of the
table's own non-null scores, taken as a scalar subquery, so the whole report
stays one lazy plan and equal scores always share a label. A null input gives
a null score and the label ``Unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.stats import approx_quantiles, exact_quantiles

UNKNOWN = "Unknown"

# Absolute bounds (inclusive upper limits, tested in order) and their labels.
DURATION_BOUNDS = [(15, "Express"), (45, "Normal"), (120, "Long")]
DURATION_OVER = "Marathon"
SIZE_BOUNDS = [(5, "Minimal"), (10, "Standard"), (15, "Rich")]
SIZE_OVER = "Elaborate"

COMPLEXITY_QUANTILES = [0.33, 0.67]
COMPLEXITY_LABELS = ["Simple", "Moderate", "Complex"]
EFFICIENCY_QUANTILES = [0.25, 0.75]
EFFICIENCY_LABELS = ["Low Efficiency", "Medium Efficiency", "High Efficiency"]


def _bounded_label(value: Column, bounds: list[tuple[float, str]], over: str) -> Column:
    out = F.when(value.isNull(), F.lit(UNKNOWN))
    for limit, label in bounds:
        out = out.when(value <= F.lit(limit), F.lit(label))
    return out.otherwise(F.lit(over))


def _relative_label(score: Column, cuts: Column, labels: list[str]) -> Column:
    out = F.when(score.isNull(), F.lit(UNKNOWN))
    for i, label in enumerate(labels[:-1]):
        out = out.when(score <= cuts[i], F.lit(label))
    return out.otherwise(F.lit(labels[-1]))


def complexity_score(agg: DataFrame) -> Column:
    return F.col("n_steps") + F.lit(0.5) * F.col("n_ingredients")


def efficiency_score(agg: DataFrame) -> Column:
    """``avg_rating / minutes`` with minutes under 1 counted as 1.

    Written with ``when`` rather than ``greatest`` so a null ``minutes`` stays
    null instead of becoming 1.
    """
    m = F.col("minutes")
    return F.col("avg_rating") / F.when(m < 1, F.lit(1.0)).otherwise(m)


def add_complexity(agg: DataFrame) -> DataFrame:
    """Adds ``complexity_score`` and ``complexity_category`` (Simple/Moderate/Complex
    against the table's P33 and P67)."""
    scored = agg.withColumn("complexity_score", complexity_score(agg))
    cuts = scored.select(exact_quantiles("complexity_score", COMPLEXITY_QUANTILES)).scalar()
    return scored.withColumn("complexity_category",
                             _relative_label(F.col("complexity_score"), cuts, COMPLEXITY_LABELS))


def add_duration(agg: DataFrame) -> DataFrame:
    """Adds ``duration_category`` from mean minutes: Express/Normal/Long/Marathon."""
    return agg.withColumn("duration_category", _bounded_label(F.col("minutes"), DURATION_BOUNDS, DURATION_OVER))


def add_efficiency(agg: DataFrame) -> DataFrame:
    """Adds ``efficiency_score`` and its Low/Medium/High Efficiency label
    against the table's P25 and P75."""
    scored = agg.withColumn("efficiency_score", efficiency_score(agg))
    cuts = scored.select(exact_quantiles("efficiency_score", EFFICIENCY_QUANTILES)).scalar()
    return scored.withColumn("efficiency_category",
                             _relative_label(F.col("efficiency_score"), cuts, EFFICIENCY_LABELS))


def add_recipe_size(agg: DataFrame) -> DataFrame:
    """Adds ``recipe_size_category`` from mean n_ingredients: Minimal/Standard/Rich/Elaborate."""
    return agg.withColumn("recipe_size_category",
                          _bounded_label(F.col("n_ingredients"), SIZE_BOUNDS, SIZE_OVER))


def add_categories(agg: DataFrame) -> DataFrame:
    """All four categories; each column is added only when its inputs exist."""
    cols = set(agg.columns)
    out = agg
    if {"n_steps", "n_ingredients"} <= cols:
        out = add_complexity(out)
    if "minutes" in cols:
        out = add_duration(out)
    if {"avg_rating", "minutes"} <= cols:
        out = add_efficiency(out)
    if "n_ingredients" in cols:
        out = add_recipe_size(out)
    return out


def approx_efficiency_thresholds(agg: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One row ``(p25, p75)`` of the efficiency score from a bounded-memory
    quantile sketch (rank error about ``1/accuracy``); null when no score."""
    q = approx_quantiles(efficiency_score(agg), EFFICIENCY_QUANTILES, accuracy)
    return agg.select(q.alias("q")).select(F.col("q")[0].cast("double").alias("p25"),
                                           F.col("q")[1].cast("double").alias("p75"))


def category_insights(report: DataFrame) -> DataFrame:
    """Recipes and mean rating per label of every category or segment column.

    The dimension columns are unpivoted into ``(dimension, label)`` so a single
    aggregate (one shuffle, partially combined per task) covers them all.
    """
    dims = [c for c in report.columns if "category" in c or "segment" in c]
    if not dims:
        return report.sparkSession.createDataFrame(
            [], "dimension string, label string, recipes bigint, mean_rating double")
    long = report.select(F.col("avg_rating"), *[F.col(c).cast("string") for c in dims]).unpivot(
        ["avg_rating"], dims, "dimension", "label")
    return long.groupBy("dimension", "label").agg(
        F.count(F.lit(1)).alias("recipes"), F.bround(F.avg("avg_rating"), 2).alias("mean_rating"))
