"""History of every recipe through its uploads: which values held from when until when.

A recipe may be uploaded very often, so its history is never sorted as a whole. Each day's
uploads are compared among themselves, and one row per recipe and day links the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.uploads import CLEAN_COLUMNS, values_of_upload
from larder.sources.written import write_once

# Stands for the time of the catalogue's own row, which precedes all uploads.
START = "0001-01-01 00:00:00"


def recipe_states(recipes: DataFrame, clean: DataFrame) -> DataFrame:
    """``(id, since, state)``: the catalogue's values of each recipe and those that each upload gives it.

    An upload's missing values are the catalogue's. Of uploads of one recipe at the same
    time the one with the largest ``upload_id`` counts.
    """
    values, types = values_of_upload("u"), dict(recipes.dtypes)
    base = recipes.dropDuplicates(["id"]).select("id", *values)
    uploads = (clean.groupBy(F.col("recipe_id").alias("of"), F.col("uploaded_at").alias("since"))
               .agg(F.max_by(F.struct(*CLEAN_COLUMNS), "upload_id").alias("u")))
    merged = uploads.join(base.alias("r"), F.col("of") == F.col("r.id"), "left").select(
        F.col("of").alias("id"), "since",
        F.struct(*[F.coalesce(value.cast(types[c]), F.col(f"r.{c}")).alias(c) for c, value in values.items()]).alias("state"))
    return base.select("id", F.lit(START).cast("timestamp_ntz").alias("since"), F.struct(*values).alias("state")).union(merged)


def recipe_versions(states: DataFrame) -> DataFrame:
    """``(id, version, ..., valid_from, valid_to)``: a row for each state that differs from the one before.

    Versions count from 1. ``valid_from`` is null for the catalogue's own values and
    ``valid_to`` for those that still hold.
    """
    states = write_once(states.withColumn("day", F.to_date("since")))
    day, days = Window.partitionBy("id", "day").orderBy("since"), Window.partitionBy("id").orderBy("day")
    last = states.groupBy("id", "day").agg(F.max_by("state", "since").alias("last"))
    last = last.select("id", "day", F.lag("last").over(days).alias("day_before"))
    before = F.coalesce(F.lag("state").over(day), "day_before")
    changed = write_once(states.join(last, ["id", "day"]).withColumn("before", before)
                         .where(~F.col("state").eqNullSafe(F.col("before"))).select("id", "day", "since", "state"))

    links = changed.groupBy("id", "day").agg(F.count("*").alias("n"), F.min("since").alias("first")).select(
        "id", "day", (F.sum("n").over(days) - F.col("n")).alias("earlier"), F.lead("first").over(days).alias("next_day"))
    return changed.join(links, ["id", "day"]).select(
        "id", (F.col("earlier") + F.row_number().over(day)).cast("int").alias("version"), "state.*",
        F.nullif("since", F.lit(START).cast("timestamp_ntz")).alias("valid_from"), F.coalesce(F.lead("since").over(day), "next_day").alias("valid_to"))
