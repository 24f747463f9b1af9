"""Streaming jobs over the review table.

Each job streams the review files of the folder with the fixed review schema
until all present rows are processed (an ``availableNow`` trigger), keeping
its progress in a checkpoint under the shared work folder, and returns the
result table as it stands. Pointing ``run_*`` at the same ``work`` folder
again resumes from the checkpoint: only new files are read, and the output
is the same as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.plans.common import log
from larder.session import work_path
from larder.streaming import reviews as rv

# The review table in a folder of tables: one file, or a folder of part files.
# It is named as a pattern, because a stream takes a single file only that way.
REVIEWS = "{interactions.parquet}"


def _run(starter, spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> str:
    query = starter(spark, source, work + "/output", work + "/checkpoint", available_now=True,
                    max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return work + "/output"


def run_recipe_counts(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return rv.read_recipe_counts(spark, _run(rv.start_recipe_counts, spark, source, work, max_files_per_trigger))


def run_daily_reviews(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    out = _run(rv.start_daily_reviews, spark, source, work, max_files_per_trigger)
    if log.isEnabledFor(20):
        log.info("streaming_daily_reviews: %s", rv.read_invalid_date_count(spark, out).first().asDict())
    return rv.read_daily_reviews(spark, out)


def run_unique_reviews(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return rv.read_unique_reviews(spark, _run(rv.start_unique_reviews, spark, source, work, max_files_per_trigger))


def run_ingest(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Usable reviews by month; ``larder.streaming.reviews.read_quarantine`` reads the others from ``work/output``."""
    return rv.read_usable(spark, _run(rv.start_ingest, spark, source, work, max_files_per_trigger))


def streaming_recipe_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running review count and mean rating per recipe, from the review stream."""
    return run_recipe_counts(spark, folder + "/" + REVIEWS, work_path(spark, "streaming_recipe_counts", fresh=True))


def streaming_daily_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews and mean rating per valid calendar day, from the review stream."""
    return run_daily_reviews(spark, folder + "/" + REVIEWS, work_path(spark, "streaming_daily_reviews", fresh=True))


def streaming_unique_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct review once, from the review stream."""
    return run_unique_reviews(spark, folder + "/" + REVIEWS, work_path(spark, "streaming_unique_reviews", fresh=True))


def ingest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable review once, by month, from the review stream; the others are quarantined."""
    return run_ingest(spark, folder + "/" + REVIEWS, work_path(spark, "ingest_reviews", fresh=True))
