"""Recommendation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import recommend as rec
from larder.plans.common import interactions, log, output_table, recipes
from larder.sources.written import write_once, write_table


def recommend_recipes(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """For every reviewer the ``n`` recipes that they would probably rate highest among those they haven't reviewed.

    Written as a table, with the model's error and that of the mean beside it.
    """
    catalogue = recipes(spark, folder)
    pairs = write_once(rec.rated_pairs(interactions(spark, folder), catalogue))
    fitted = rec.fit_ratings(pairs)
    errors = output_table(spark, folder, "recommend_recipes", "errors")
    error = write_table(rec.model_error(fitted), errors).first()
    log.info("recommend_recipes: error %s, of the mean %s, written to %s", error["model_error"], error["mean_error"], errors)
    names = catalogue.select("id", "name").dropDuplicates(["id"]).withColumnRenamed("id", "recipe_id")
    best = rec.recommend(fitted, pairs, n).join(names, "recipe_id").select(
        "user_id", "rank", "recipe_id", "name", "predicted_rating")
    return write_table(best, output_table(spark, folder, "recommend_recipes", "recommendations"))
