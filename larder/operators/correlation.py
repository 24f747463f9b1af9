"""How strongly the columns of a table move together, by value and by rank.

Ranks need the order of all values. They are found without sorting the table in one
task: equal values are counted together, the counts are summed within ranges of
values, and each range starts where the ranges below it end. Ranges hold about
equally many rows, from a quantile sketch that only decides the split.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.stats import approx_quantiles
from larder.operators.joins import target_tasks
from larder.sources.written import write_once

PAIR = ["x", "y"]


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(x, y, recipes, pearson, spearman)`` for every two columns, in their order.

    Only rows with both values count; ``recipes`` is their number. Equal values
    share the mean of their ranks. Both figures are null with fewer than two rows
    or where a column has one value only.
    """
    both = F.explode(F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).cast("double").alias("vx"), F.col(y).cast("double").alias("vy"))
        for x, y in combinations(columns, 2)]))
    # Rows with the same two values count as one with their number as weight.
    groups = write_once(df.select(both.alias("p")).select("p.*").where("vx is not null and vy is not null")
                        .groupBy(*PAIR, "vx", "vy").agg(F.count("*").alias("n")))
    means = groups.groupBy(*PAIR).agg(F.sum("n").alias("recipes"), *[
        (F.sum(F.col(v) * F.col("n")) / F.sum("n")).alias(f"mean_{v}") for v in ("vx", "vy")],
        (F.min("vx") < F.max("vx")).alias("varies_x"), (F.min("vy") < F.max("vy")).alias("varies_y"))
    bounds = _bounds(df, columns)
    ranked = groups
    for side in PAIR:
        ranked = ranked.join(_mean_ranks(groups, side, bounds), [*PAIR, f"v{side}"])
    middle = (F.col("recipes") + 1) / 2
    usable = F.col("varies_x") & F.col("varies_y")
    # Joined to all pairs, as one without any common row has no group.
    pairs = df.sparkSession.createDataFrame(list(combinations(columns, 2)), "x string, y string")
    figures = ranked.join(F.broadcast(means), PAIR).groupBy(*PAIR).agg(
        F.first("recipes").alias("recipes"), F.first(usable).alias("usable"),
        _coefficient(F.col("vx") - F.col("mean_vx"), F.col("vy") - F.col("mean_vy")).alias("pearson"),
        _coefficient(F.col("rank_x") - middle, F.col("rank_y") - middle).alias("spearman"))
    return pairs.join(figures, PAIR, "left").select(
        *PAIR, F.coalesce("recipes", F.lit(0)).cast("bigint").alias("recipes"),
        *[F.when(F.col("usable"), F.col(c)).alias(c) for c in ("pearson", "spearman")])


def _coefficient(dx: Column, dy: Column) -> Column:
    """Linear correlation of values given by their distance from the mean, each ``n`` times."""
    n = F.col("n")
    found = F.try_divide(F.sum(dx * dy * n), F.sqrt(F.sum(dx * dx * n)) * F.sqrt(F.sum(dy * dy * n)))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found))


def _bounds(df: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """Ends of a column's ranges: as many ranges as the session has shuffle partitions."""
    tasks = target_tasks(df)
    shares = [k / tasks for k in range(1, tasks)]
    found = df.agg(*[approx_quantiles(F.col(c).cast("double"), shares).alias(c) for c in columns]).first()
    return {c: sorted(set(found[c] or [])) for c in columns}


def _mean_ranks(groups: DataFrame, side: str, bounds: dict[str, list[float]]) -> DataFrame:
    """``rank_<side>`` of every value of one side, within its pair."""
    value, part = F.col(f"v{side}"), F.lit(None).cast("int")
    for column, ends in bounds.items():
        own = F.size(F.filter(F.array(*[F.lit(float(end)) for end in ends]).cast("array<double>"), lambda end: end < value))
        part = F.when(F.col(side) == column, own).otherwise(part)
    counts = groups.groupBy(*PAIR, value).agg(F.sum("n").alias("same")).withColumn("part", part)
    sizes = counts.groupBy(*PAIR, "part").agg(F.sum("same").alias("size"))
    below = F.sum("size").over(Window.partitionBy(*PAIR).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(*PAIR, "part", F.coalesce(below, F.lit(0)).alias("start"))
    before = F.sum("same").over(Window.partitionBy(*PAIR, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1))
    return (counts.withColumn("before", F.coalesce(before, F.lit(0))).join(F.broadcast(starts), [*PAIR, "part"])
            .select(*PAIR, f"v{side}", (F.col("start") + F.col("before") + (F.col("same") + 1) / 2).alias(f"rank_{side}")))
