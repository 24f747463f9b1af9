"""Recommendations from a factor model of ratings (alternating least squares).

Users and recipes get a few learned factors each; a predicted rating is the mean
rating plus their product. That product is at most the length of the recipe's
factors times that of the user's, which spares most recipes a look:

* Every user first meets the few thousand longest recipes, the leaders. They hold
  enough that the user hasn't reviewed, so the last of those sets a floor.
* The other recipes lie in bands by length. A user meets only the bands that are
  long enough to reach the floor, a few hundredths of all recipes for most users.

A user's reviewed recipes are taken out afterwards, so a band passes on as many more
of its best as the user has reviewed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import target_tasks
from larder.session import checkpoint_dir
from larder.sources.written import write_once

FACTORS = 8
ITERATIONS = 8
REGULARIZATION = 0.05
LEADERS = 4096
BAND_ITEMS = 16384
# Users that meet a band in one group, and those of them that are scored at once.
GROUP_USERS = 20_000
TILE_USERS = 128
# Products of the same factors differ by less than this share of their lengths, however they are summed.
ROUNDING = 1e-5


@dataclass(frozen=True)
class RatingModel:
    """A fitted model, with the numbers that stand for users and recipes in it."""

    model: ALSModel | None
    mean: float
    values: DataFrame
    users: DataFrame
    items: DataFrame


def rated_pairs(interactions: DataFrame, recipes: DataFrame) -> DataFrame:
    """``(user_id, recipe_id, value)`` for every reviewed recipe of the catalogue.

    ``value`` is the mean of the user's ratings from 1 to 5, null if there is none.
    Reviews without a user or recipe are left out.
    """
    known = recipes.select(F.col("id").alias("recipe_id")).distinct()
    return (interactions.where("user_id is not null and recipe_id is not null")
            .groupBy("user_id", "recipe_id").agg(F.avg(F.when(F.col("rating").between(1, 5), F.col("rating"))).alias("value"))
            .join(known, "recipe_id", "left_semi"))


def numbered(df: DataFrame, column: str) -> DataFrame:
    """``(column, number)``: the distinct values, numbered from 0 without gaps.

    Values are numbered within buckets by hash, each of which starts where the one before ends.
    """
    values = write_once(df.select(column).distinct().withColumn("bucket", F.pmod(F.xxhash64(column), F.lit(target_tasks(df)))))
    before = F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = values.groupBy("bucket").agg(F.count("*").alias("n")).select("bucket", F.coalesce(before, F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("bucket").orderBy(column)) - 1
    return values.join(F.broadcast(starts), "bucket").select(column, (F.col("start") + within).cast("int").alias("number"))


def fit_ratings(pairs: DataFrame, factors: int = FACTORS, iterations: int = ITERATIONS) -> RatingModel:
    """Learn from all pairs with a value. Without any, the model is empty and recommends nothing."""
    checkpoint_dir(pairs.sparkSession)  # long fits cut their lineage there
    values = pairs.where("value is not null")
    users, items = write_once(numbered(values, "user_id")), write_once(numbered(values, "recipe_id"))
    mean = values.select(F.avg("value")).first()[0]
    if mean is None:
        return RatingModel(None, 0.0, values, users, items)
    training = write_once(values.join(users.withColumnRenamed("number", "user"), "user_id")
                          .join(items.withColumnRenamed("number", "item"), "recipe_id")
                          .select("user", "item", "value", (F.col("value") - mean).cast("float").alias("rating")))
    model = ALS(rank=factors, maxIter=iterations, regParam=REGULARIZATION, userCol="user", itemCol="item",
                ratingCol="rating", seed=1).fit(training)
    return RatingModel(model, mean, training, users, items)


def model_error(fitted: RatingModel) -> DataFrame:
    """One row: training ``values``, root mean squared ``model_error``, and ``mean_error`` of always predicting the mean."""
    error = lambda c: F.sqrt(F.avg(c * c))
    if fitted.model is None:
        return fitted.values.agg(F.count("*").alias("values"), F.avg("value").alias("model_error"), F.avg("value").alias("mean_error"))
    return fitted.model.transform(fitted.values).agg(
        F.count("*").alias("values"), error(F.col("rating") - F.col("prediction")).alias("model_error"),
        error(F.col("rating")).alias("mean_error"))


def recommend(fitted: RatingModel, pairs: DataFrame, n: int = 10) -> DataFrame:
    """``(user_id, rank, recipe_id, predicted_rating)``: each user's ``n`` best recipes among those not reviewed.

    Only users and recipes with a training value take part. A user gets fewer than
    ``n`` only if fewer recipes are left.
    """
    if fitted.model is None:
        return fitted.values.select("user_id", F.lit(0).alias("rank"), "recipe_id", F.col("value").alias("predicted_rating"))
    reviewed = write_once(pairs.join(fitted.users.withColumnRenamed("number", "user"), "user_id")
                          .join(fitted.items.withColumnRenamed("number", "item"), "recipe_id").select("user", "item"))
    wanted = reviewed.groupBy("user").agg((F.count("*") + n).alias("wanted"))
    found = _contenders(fitted, reviewed, wanted, n)
    best_first = Window.partitionBy("user").orderBy(F.desc("rating"), "recipe_id")
    return (found.join(reviewed, ["user", "item"], "left_anti")
            .join(fitted.items.withColumnRenamed("number", "item"), "item")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
            .join(fitted.users.withColumnRenamed("number", "user"), "user")
            .select("user_id", "rank", "recipe_id", (F.col("rating") + fitted.mean).cast("double").alias("predicted_rating")))


def _contenders(fitted: RatingModel, reviewed: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``(user, item, rating)`` with each user's ``n`` best items that aren't ``reviewed``, and some others."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    items = write_once(fitted.model.itemFactors.join(fitted.items, F.col("id") == F.col("number")).select(
        F.col("id").alias("item"), "recipe_id", "features", length.alias("length")))
    leaders = write_once(items.orderBy(F.desc("length"), "recipe_id").limit(LEADERS))
    first = leaders.select("features", "length").collect()  # at most LEADERS rows
    others = items.join(F.broadcast(leaders.select("item")), "item", "left_anti")
    bands = max(1, -(-(items.count() - len(first)) // BAND_ITEMS))
    banded = write_once(others.repartitionByRange(bands, F.desc("length"), "item").withColumn("band", F.spark_partition_id() + 1)
                        .unionByName(leaders.withColumn("band", F.lit(0))))

    seen = reviewed.join(F.broadcast(leaders.select("item")), "item", "left_semi").groupBy("user").agg(F.count("*").alias("seen"))
    users = (fitted.model.userFactors.withColumnRenamed("id", "user").join(wanted, "user").join(seen, "user", "left")
             .select("user", "features", "wanted", (F.coalesce("seen", F.lit(0)) + n).alias("place")))
    floors = write_once(users.mapInArrow(
        _floors(np.array([r["features"] for r in first], dtype=np.float32), max(r["length"] for r in first)),
        "user int, features array<float>, wanted long, floor float, reach double"))

    longest = F.broadcast(banded.groupBy("band").agg(F.max("length").alias("longest")))
    meeting = floors.join(longest, (F.col("band") == 0) | (F.col("longest") >= F.col("reach")))
    parts = write_once(meeting.groupBy("band").agg(F.ceil(F.count("*") / GROUP_USERS).cast("int").alias("parts")))
    sides = [meeting.join(F.broadcast(parts), "band").withColumn("part", F.pmod(F.hash("user"), F.col("parts"))),
             banded.join(F.broadcast(parts), "band").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))]
    tasks = target_tasks(reviewed)
    users, items = [side.toDF(*side.columns).repartition(tasks, "band", "part").groupBy("band", "part") for side in sides]
    return users.cogroup(items).applyInArrow(_best_of_band, "user int, item int, rating float")


def _factors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The column ``features`` as a matrix."""
    return np.asarray(pc.list_flatten(table["features"])).reshape(table.num_rows, -1)


def _floors(leaders: np.ndarray, longest: float) -> Callable:
    """Replaces ``place`` by ``floor``, the rating of the leader in that place, and ``reach``, the shortest item that
    can be above it. Both are minus infinity if there are fewer leaders."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            factors, place = _factors(batch), batch["place"].to_numpy()
            floor = np.full(len(place), -np.inf)
            for start in range(0, len(place), TILE_USERS):
                tile = slice(start, start + TILE_USERS)
                at = len(leaders) - place[tile]
                enough = np.flatnonzero(at >= 0)
                if len(enough):
                    ratings = np.partition(factors[tile][enough] @ leaders.T, np.unique(at[enough]), axis=1)
                    floor[start + enough] = ratings[np.arange(len(enough)), at[enough]]
            length = np.linalg.norm(factors.astype(np.float64), axis=1)
            floor -= ROUNDING * length * longest
            # Without factors all items are equal, and the leaders will do.
            reach = np.where(length > 0, floor / np.where(length > 0, length, 1), np.where(np.isfinite(floor), np.inf, -np.inf))
            yield pa.RecordBatch.from_arrays(
                [batch["user"], batch["features"], batch["wanted"], pa.array(floor.astype(np.float32)), pa.array(reach)],
                ["user", "features", "wanted", "floor", "reach"])

    return find


def _best_of_band(users: pa.Table, items: pa.Table) -> pa.Table:
    """The items of one band above each user's floor, at most as many as ``wanted``; of equal ones the smallest recipes."""
    found = [(np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.float32))]
    if users.num_rows and items.num_rows:
        items = items.sort_by("recipe_id")
        band, own, numbers = _factors(items), _factors(users), items["item"].to_numpy()
        user, floor, wanted = (users[name].to_numpy() for name in ("user", "floor", "wanted"))
        leading = items["band"][0].as_py() == 0
        for start in range(0, len(user), TILE_USERS):
            tile = slice(start, start + TILE_USERS)
            ratings, low = own[tile] @ band.T, floor[tile, None]
            who, what = np.divmod(np.flatnonzero(ratings >= low if leading else ratings > low), len(band))
            who += start
            # Summed alike for all, so that equal items stay equal.
            rating = (own[who].astype(np.float64) * band[what]).sum(axis=1).astype(np.float32)
            order = np.lexsort([what, -rating, who])
            who, what, rating = who[order], what[order], rating[order]
            place = np.arange(len(who)) - np.searchsorted(who, who)
            best = place < wanted[who]
            found.append((user[who[best]], numbers[what[best]], rating[best]))
    return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], ["user", "item", "rating"])
