"""Structured Streaming jobs over the review feed.

Each job reads review files as they land in a folder, with a fixed schema
(no inference), and keeps its progress in a checkpoint folder on shared
storage. Rows that never change once written go to Spark's own file table,
which commits each micro-batch once. Running totals do change, which that table
can't express; they go through ``foreachBatch``: every micro-batch is written to
its own ``batch=<id>`` folder and committed with a marker, and a batch that is
already committed is skipped when Spark replays it after a failure. Either way
the output is exactly-once across stops, restarts and lost executors.

* :func:`start_recipe_counts` - running count and mean rating per recipe
  (stateful aggregation, update mode; readers take each recipe's latest row).
* :func:`start_daily_reviews` - reviews and mean rating per calendar day,
  late rows included; rows with an invalid date are counted under a null day
  and reported as a side figure.
* :func:`start_unique_reviews` - the distinct reviews, each emitted once
  whenever its copies arrive (streaming deduplication on a row digest).
* :func:`start_ingest` - the distinct reviews again, checked and divided into
  usable ones by month and a quarantine.

No watermark is set: the feed delivers rows long after later-dated ones and
every one must count. The state is one small row per recipe, per day, or one
digest per distinct review, spread over the shuffle partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.dates import parse_review_date
from larder.sources.tables import INTERACTIONS_SCHEMA

MARKER = "_BATCH_COMMITTED"


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The review file or files at ``source`` as a stream, with the fixed review schema."""
    reader = spark.readStream.schema(INTERACTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed_batches(spark: SparkSession, output: str) -> dict[int, str]:
    fs, root = _fs(spark, output)
    if not fs.exists(root):
        return {}
    found = {}
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch=") and fs.exists(st.getPath().suffix("/" + MARKER)):
            found[int(name.split("=")[1].split("-")[0])] = st.getPath().toString()
    return found


def batch_writer(output: str):
    """A ``foreachBatch`` function writing each batch once to ``output/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fs, pattern = _fs(spark, f"{output.rstrip('/')}/batch={batch_id}-*/{MARKER}")
        if fs.globStatus(pattern):
            return
        folder = f"{output.rstrip('/')}/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(folder)
        fs, marker = _fs(spark, folder + "/" + MARKER)
        fs.create(marker, False).close()

    return write


def read_batches(spark: SparkSession, output: str, schema) -> DataFrame:
    """Every committed batch of ``output`` with its ``batch_id``."""
    folders = _committed_batches(spark, output)
    if not folders:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("bigint"))
    rows = spark.read.schema(schema).parquet(*[folders[b] for b in sorted(folders)])
    batch = F.regexp_extract(F.input_file_name(), r"/batch=([0-9]+)-", 1).cast("bigint")
    return rows.withColumn("batch_id", batch)


def _start(df: DataFrame, output: str, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(output)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _start_table(df: DataFrame, output: str, checkpoint: str, available_now: bool, *divided_by: str) -> StreamingQuery:
    """Append the stream to a Parquet table that Spark commits batch by batch."""
    writer = (df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
              .option("path", output).partitionBy(*divided_by))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- running counts per recipe ---------------------------------------------

RECIPE_COUNTS_SCHEMA = "recipe_id bigint, interactions bigint, rating_sum double, rated bigint"


def recipe_counts_updates(reviews: DataFrame) -> DataFrame:
    """Running ``(recipe_id, interactions, rating_sum, rated)`` per recipe."""
    rating = F.col("rating").cast("double")
    return (reviews.filter(F.col("recipe_id").isNotNull()).groupBy("recipe_id")
            .agg(F.count(F.lit(1)).alias("interactions"), F.sum(rating).alias("rating_sum"),
                 F.count(rating).alias("rated")))


def start_recipe_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = review_stream(spark, source, max_files_per_trigger)
    return _start(recipe_counts_updates(stream), output, checkpoint, "update", available_now)


def read_recipe_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current ``(recipe_id, interactions, mean_rating)``: each recipe's latest update."""
    rows = read_batches(spark, output, RECIPE_COUNTS_SCHEMA)
    latest = rows.groupBy("recipe_id").agg(F.max_by(F.struct("interactions", "rating_sum", "rated"),
                                                    F.col("batch_id")).alias("s"))
    return latest.select("recipe_id", F.col("s.interactions").alias("interactions"),
                         F.try_divide(F.col("s.rating_sum"), F.col("s.rated")).alias("mean_rating"))


# --- reviews per day ----------------------------------------------------------

DAILY_SCHEMA = "day date, reviews bigint, rating_sum double, rated bigint"


def daily_updates(reviews: DataFrame) -> DataFrame:
    """Running ``(day, reviews, rating_sum, rated)``; invalid dates under a null day."""
    rating = F.col("rating").cast("double")
    day = F.to_date(parse_review_date(F.col("date")))
    return (reviews.select(day.alias("day"), rating.alias("rating")).groupBy("day")
            .agg(F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("rating_sum"),
                 F.count("rating").alias("rated")))


def start_daily_reviews(spark: SparkSession, source: str, output: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = review_stream(spark, source, max_files_per_trigger)
    return _start(daily_updates(stream), output, checkpoint, "update", available_now)


def _latest_daily(spark: SparkSession, output: str) -> DataFrame:
    rows = read_batches(spark, output, DAILY_SCHEMA)
    latest = rows.groupBy("day").agg(F.max_by(F.struct("reviews", "rating_sum", "rated"),
                                              F.col("batch_id")).alias("s"))
    return latest.select("day", F.col("s.reviews").alias("reviews"),
                         F.try_divide(F.col("s.rating_sum"), F.col("s.rated")).alias("mean_rating"))


def read_daily_reviews(spark: SparkSession, output: str) -> DataFrame:
    """Current ``(day, reviews, mean_rating)`` per valid calendar day."""
    return _latest_daily(spark, output).filter(F.col("day").isNotNull())


def read_invalid_date_count(spark: SparkSession, output: str) -> DataFrame:
    """One row ``(invalid_dates)``: reviews whose date is not valid."""
    return (_latest_daily(spark, output).filter(F.col("day").isNull())
            .agg(F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("invalid_dates")))


# --- distinct reviews -----------------------------------------------------------

REVIEW_COLUMNS = ["user_id", "recipe_id", "date", "rating", "review"]


def row_digest(df: DataFrame) -> DataFrame:
    """Adds ``_digest``: SHA-256 of the row's five columns (nulls and text exact).

    The JSON form names every non-null field, so rows differing in which
    columns are null, or in any character of a text, never share a form; the
    state keeps 32 bytes per distinct review instead of the review text.
    """
    return df.withColumn("_digest", F.sha2(F.to_json(F.struct(*REVIEW_COLUMNS)), 256))


def unique_reviews(reviews: DataFrame) -> DataFrame:
    return row_digest(reviews).dropDuplicates(["_digest"]).select(*REVIEW_COLUMNS)


def start_unique_reviews(spark: SparkSession, source: str, output: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    stream = review_stream(spark, source, max_files_per_trigger)
    return _start_table(unique_reviews(stream), output, checkpoint, available_now)


def read_unique_reviews(spark: SparkSession, output: str) -> DataFrame:
    """The distinct reviews written so far."""
    return spark.read.schema(INTERACTIONS_SCHEMA).parquet(output).select(*REVIEW_COLUMNS)


# --- checked reviews by month -----------------------------------------------------

# Files that a batch writes for one month, so that a busy month isn't one task's work.
FILES_PER_MONTH = 4
INGESTED_SCHEMA = ("user_id bigint, recipe_id bigint, date string, rating bigint, review string, ts timestamp_ntz, "
                   "failing array<string>, usable boolean, month string")


def checked_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct reviews with ``ts``, the ``failing`` columns, ``usable`` and ``month`` (of ``ts``; null if unusable)."""
    ts = parse_review_date(F.col("date"))
    needed = {"user_id": F.col("user_id"), "recipe_id": F.col("recipe_id"), "date": ts, "rating": F.col("rating")}
    checked = row_digest(reviews).dropDuplicates(["_digest"]).withColumns({
        "ts": ts, "failing": F.array_compact(F.array(*[F.when(value.isNull(), name) for name, value in needed.items()]))})
    checked = checked.withColumn("usable", F.size("failing") == 0)
    checked = checked.withColumn("month", F.when(F.col("usable"), F.date_format("ts", "yyyy-MM")))
    return checked.repartition("month", F.pmod(F.xxhash64("_digest"), F.lit(FILES_PER_MONTH))).drop("_digest")


def start_ingest(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One stream into one table, whose first division keeps usable and quarantined reviews apart.

    Both parts are therefore committed together, and a restart can't repeat or lose rows in either.
    """
    stream = review_stream(spark, source, max_files_per_trigger)
    return _start_table(checked_reviews(stream), output, checkpoint, available_now, "usable", "month")


def read_usable(spark: SparkSession, output: str) -> DataFrame:
    """``(user_id, recipe_id, ts, rating, review, month)``; a filter on the month reads that month only."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(output).where("usable").select(
        "user_id", "recipe_id", "ts", "rating", "review", "month")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Unusable reviews as given, and the names of the ``failing`` columns."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(output).where("not usable").select(*REVIEW_COLUMNS, "failing")
