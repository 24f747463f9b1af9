"""Helpers shared by the jobs: typed table readers and output folders."""

from __future__ import annotations

import logging
import zlib

from pyspark.sql import DataFrame, SparkSession

from larder.session import work_path
from larder.sources import tables as T

log = logging.getLogger("larder")


def recipes(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_recipes(spark, folder)


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_interactions(spark, folder)


def recipe_upload(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_recipe_upload(spark, folder)


def watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_watchlist(spark, folder)


def search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_search_terms(spark, folder)


def output_table(spark: SparkSession, folder: str, job: str, table: str) -> str:
    """Where a job writes a table made from the tables in ``folder``.

    Always the same place under the shared work folder, so each run replaces the
    table of the one before, whichever session made it.
    """
    return work_path(spark, f"{job}/{zlib.crc32(folder.rstrip('/').encode()):08x}/{table}")
