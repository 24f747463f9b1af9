"""Typed readers for the recipe catalogue, its reviews and side tables.

Every reader takes the folder holding the tables (any Hadoop URI) and reads
with a fixed schema, so no inference pass runs and the Parquet scan can prune
columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECIPES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("minutes", T.LongType()),
    T.StructField("contributor_id", T.LongType()),
    T.StructField("submitted", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("nutrition", T.StringType()),
    T.StructField("n_steps", T.LongType()),
    T.StructField("steps", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("ingredients", T.StringType()),
    T.StructField("n_ingredients", T.LongType()),
])

INTERACTIONS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("recipe_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("rating", T.LongType()),
    T.StructField("review", T.StringType()),
])

RECIPE_UPLOAD_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("recipe_id", T.StringType()),
    T.StructField("recipe_name", T.StringType()),
    T.StructField("minutes", T.StringType()),
    T.StructField("n_steps", T.StringType()),
    T.StructField("n_ingredients", T.StringType()),
    T.StructField("ingredients", T.StringType()),
    T.StructField("submitted", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("recipe_id", T.LongType()),
    T.StructField("note", T.StringType()),
])

SEARCH_TERMS_SCHEMA = T.StructType([T.StructField("term", T.StringType())])


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return folder.rstrip("/") + "/" + name + ".parquet"


def _read(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_recipes(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "recipes", RECIPES_SCHEMA)


def read_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "interactions", INTERACTIONS_SCHEMA)


def read_recipe_upload(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "recipe_upload", RECIPE_UPLOAD_SCHEMA)


def read_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "watchlist", WATCHLIST_SCHEMA)


def read_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "search_terms", SEARCH_TERMS_SCHEMA)


def tidy_name(name: str) -> str:
    """Header tidying: strip, lower-case, each remaining space to ``_``."""
    return name.strip().lower().replace(" ", "_")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`tidy_name`, keeping column order.

    A pure projection: it costs nothing at run time and keeps pushdown intact.
    """
    return df.toDF(*[tidy_name(c) for c in df.columns])


PARQUET_SUFFIXES = (".parquet", ".pq")
CSV_SUFFIXES = (".csv",)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Open a table by its file name and tidy its column names.

    ``.parquet`` / ``.pq`` are read as Parquet and ``.csv`` as a quoted UTF-8
    CSV with a header (see :func:`larder.sources.csv_io.read_quoted_csv`). A
    missing path raises ``FileNotFoundError`` and any other suffix
    ``ValueError``. Each call builds a new read with the file listing
    refreshed, so a reload after the file changed sees the new rows.
    """
    suffix = os.path.splitext(path.rstrip("/"))[1].lower()
    if suffix not in PARQUET_SUFFIXES + CSV_SUFFIXES:
        raise ValueError(f"unsupported table format {suffix or '(none)'!r} for {path}")
    if not _exists(spark, path):
        raise FileNotFoundError(path)
    spark.catalog.refreshByPath(path)
    if suffix in PARQUET_SUFFIXES:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
    else:
        from larder.sources.csv_io import read_quoted_csv
        df = read_quoted_csv(spark, path, schema=schema)
    return standardize_columns(df)
