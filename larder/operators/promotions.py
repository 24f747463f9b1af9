"""Reviews on the days of a promotion against those on equally many days before.

Reviews are first counted per recipe and day. Running totals then answer any period by
the difference of two of them, so a long promotion costs no more than a short one. They
are kept for the days on which some period starts or ends: a recipe has no more of these
than there are days, however many reviews and promotions it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_promotions(promotions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Promotions with a recipe and a period of at least one day, and all others."""
    usable = F.coalesce(F.col("recipe_id").isNotNull() & (F.col("ends_on") >= F.col("starts_on")), F.lit(False))
    return promotions.where(usable), promotions.where(~usable)


def running_totals(events: DataFrame, days: DataFrame) -> DataFrame:
    """``(recipe_id, day, n, total)``: reviews before each day of ``days``, and the sum of their ratings.

    ``events`` are complete reviews. Repeated rows of ``days`` count once.
    """
    daily = events.where("recipe_id is not null").groupBy("recipe_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"))
    asked = days.select("recipe_id", "day").distinct().select(
        "recipe_id", "day", F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("total"), F.lit(True).alias("asked"))
    earlier = (Window.partitionBy("recipe_id").orderBy("day", F.col("asked").desc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (daily.withColumn("asked", F.lit(False)).union(asked)
            .select("recipe_id", "day", "asked", F.sum("n").over(earlier).alias("n"), F.sum("total").over(earlier).alias("total"))
            .where("asked").drop("asked"))


def promotion_effect(promotions: DataFrame, events: DataFrame) -> DataFrame:
    """Per usable promotion: its ``days``, and the count and mean rating of its recipe's
    reviews ``during`` them and on equally many days ``before``.

    A review counts for every promotion whose days hold it. Without reviews the count
    is 0 and the mean null.
    """
    days = F.datediff("ends_on", "starts_on") + 1
    edges = F.array(F.date_sub("starts_on", days), F.col("starts_on"), F.date_add("ends_on", 1))
    periods = promotions.select("promotion_id", "recipe_id", "place", days.alias("days"), F.posexplode(edges).alias("edge", "day"))
    at = lambda edge: F.max(F.when(F.col("edge") == edge, F.struct("n", "total")))
    found = (periods.join(running_totals(events, periods), ["recipe_id", "day"])
             .groupBy("promotion_id", "recipe_id", "place", "days").agg(*[at(i).alias(f"edge{i}") for i in range(3)]))
    count = lambda i: F.col(f"edge{i + 1}.n") - F.col(f"edge{i}.n")
    mean = lambda i: F.try_divide(F.col(f"edge{i + 1}.total") - F.col(f"edge{i}.total"), count(i))
    return found.select("promotion_id", "recipe_id", "place", "days",
                        count(0).alias("reviews_before"), count(1).alias("reviews_during"),
                        mean(0).alias("rating_before"), mean(1).alias("rating_during"))
