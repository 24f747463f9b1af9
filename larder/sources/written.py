"""Tables that jobs write: results at a given path, and intermediates of one run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.session import work_path

# Tables written by this process, which a rerun may overwrite in place.
_written: set[tuple[str, str]] = set()
# An empty file in every table that this module has written. Spark skips names that begin with an underscore.
MARKER = "_written_by_larder"
REPLACED = "_replaced"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path`` and read it back.

    Writing again replaces the rows. What an earlier application wrote is not
    deleted: its files move to a folder ``_replaced-...`` inside the table, which
    readers skip and its owner may delete. A folder that holds anything but such a
    table is never touched: the write then fails.
    """
    if not path:
        raise ValueError("a written table needs a path")
    spark = df.sparkSession
    own = (spark.sparkContext.applicationId, path)
    mode = "overwrite" if own in _written else "append" if _set_aside(spark, path) else "errorifexists"
    df.write.mode(mode).parquet(path)
    _written.add(own)
    files, folder = _folder(spark, path)
    files.create(_child(spark, folder, MARKER), True).close()
    return spark.read.schema(df.schema).parquet(path)


def _folder(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and the path in its terms."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _child(spark: SparkSession, folder, name: str):
    return spark._jvm.org.apache.hadoop.fs.Path(folder, name)


def _set_aside(spark: SparkSession, path: str) -> bool:
    """Move the files of a marked table out of its readers' sight; False where there is no such table."""
    files, folder = _folder(spark, path)
    if not files.exists(_child(spark, folder, MARKER)):
        return False
    aside = _child(spark, folder, f"{REPLACED}-{uuid.uuid4().hex}")
    files.mkdirs(aside)
    for entry in files.listStatus(folder):
        name = entry.getPath().getName()
        if name != MARKER and not name.startswith(REPLACED):
            files.rename(entry.getPath(), _child(spark, aside, name))
    return True


def write_once(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Compute ``df`` now, for several later steps, and go on from the written rows.

    The rows lie in a new folder under the shared work folder, so a lost
    executor doesn't bring the work back. The folder goes when the session ends.
    """
    spark = df.sparkSession
    path = work_path(spark, name, fresh=True)
    df.write.parquet(path)
    files, folder = _folder(spark, path)
    files.deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
