"""Profiling jobs: table shapes, headline figures and null audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import profile as pr
from larder.operators.impute import impute_features
from larder.operators.prepare import conform_schema
from larder.plans.common import interactions, recipe_upload, recipes, search_terms, watchlist
from larder.sources.tables import read_table, table_path


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"recipes": recipes(spark, folder), "interactions": interactions(spark, folder),
            "recipe_upload": recipe_upload(spark, folder), "watchlist": watchlist(spark, folder),
            "search_terms": search_terms(spark, folder)}


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return pr.table_profile(_tables(spark, folder))


def key_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return pr.key_column_profile(recipes(spark, folder))


def critical_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    return pr.critical_null_audit(interactions(spark, folder), recipes(spark, folder))


def null_report(spark: SparkSession, folder: str) -> DataFrame:
    return pr.null_report({"interactions": interactions(spark, folder), "recipes": recipes(spark, folder)})


def preview_recipes(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` recipe rows by id (a top-k, repeatable)."""
    return pr.preview(recipes(spark, folder), "id", n)


def read_table_by_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """The recipe table opened by its file name, with tidy column names."""
    return read_table(spark, table_path(folder, "recipes"))


def impute_recipe_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every recipe's time, steps and ingredient count, missing ones filled from the most similar recipes."""
    return impute_features(conform_schema(recipes(spark, folder)))
