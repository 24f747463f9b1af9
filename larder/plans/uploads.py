"""Upload jobs: validate the upload sheet, quarantine bad rows, merge into recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import uploads as up
from larder.operators import versions
from larder.plans.common import log, output_table, recipe_upload, recipes
from larder.sources.written import write_table


def clean_recipe_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Valid upload rows, typed; invalid ones go to :func:`upload_rejects`."""
    return up.clean_uploads(up.validated_uploads(recipe_upload(spark, folder)))


def upload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid upload rows with the first failing check, written to a quarantine table."""
    uploads = recipe_upload(spark, folder)
    rejects = up.upload_rejects(up.validated_uploads(uploads))
    return write_table(rejects, output_table(spark, folder, "upload_rejects", "quarantine"))


def upsert_recipe_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The recipe catalogue merged with the latest valid upload per recipe, written as a table.

    Idempotent: the same inputs give the same table.
    How many recipes were updated, inserted and left unchanged is written as
    a small report table beside it (counted from the written table).
    """
    uploads, catalogue = recipe_upload(spark, folder), recipes(spark, folder)
    merged = up.upsert_recipes(catalogue, up.clean_uploads(up.validated_uploads(uploads)))
    result = write_table(merged, output_table(spark, folder, "upsert_recipe_uploads", "recipes"))
    report = result.groupBy("source").agg(F.count(F.lit(1)).alias("recipes"))
    table = output_table(spark, folder, "upsert_recipe_uploads", "report")
    write_table(report, table)
    log.info("upsert_recipe_uploads: counts by source written to %s", table)
    return result


def recipe_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every recipe's values through all valid uploads, with the time they held; written as a table."""
    states = versions.recipe_states(recipes(spark, folder), clean_recipe_uploads(spark, folder))
    return write_table(versions.recipe_versions(states), output_table(spark, folder, "recipe_versions", "versions"))
