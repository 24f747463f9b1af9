"""Intermediate tables that survive a lost executor."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from larder.session import work_path

# Folders that this process has made and not yet deleted.
_folders: list[str] = []
_of_last_stage: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then start from the written rows, however many executors go
    meanwhile. The folder is new on every call and goes when the session ends, if not before.
    """
    spark = df.sparkSession
    path = work_path(spark, f"corpus/{name}", fresh=True)
    _folders.append(path)
    df.write.parquet(path, compression="zstd")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``stored`` for the length of a block, which must write what it makes of the rows."""
    spark = df.sparkSession
    result = stored(df, name)
    path = _folders[-1]
    try:
        yield result
    finally:
        _delete(spark, path)


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """A block in which Spark deletes what a write has shuffled as soon as the write is done."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


@contextmanager
def next_stage(spark: SparkSession) -> Iterator[None]:
    """A block that builds one stage of a chain whose results are written one by one.

    What the stage before has stored is deleted first, as its result is written by now.
    """
    while _of_last_stage:
        _delete(spark, _of_last_stage.pop())
    before = set(_folders)
    yield
    _of_last_stage.extend(path for path in _folders if path not in before)


def _delete(spark: SparkSession, path: str) -> None:
    _folders.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
