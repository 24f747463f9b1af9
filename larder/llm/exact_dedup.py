"""Exact deduplication by a tree merge of sorted digest runs.

Every row belongs to one of R runs. A run holds, for each distinct text in it,
the digest, the identifier that would stay and the number of copies. In each
round, groups of ``FAN_IN`` runs merge into one: where their digests meet, the
best identifier and the summed count go on. After log(R) rounds one run is
left, spread over the cluster by digest, and its groups are handed back to the
runs that they came from.

A text with very many copies therefore never meets in one task: every run sends
one row for it, and the verdict returns once per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.scratch import stored
from larder.llm.text import lower_ascii, whole_rows

FAN_IN_BITS = 3
FAN_IN = 1 << FAN_IN_BITS


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                    carry: list[str] | None = None) -> DataFrame:
    """Group rows whose texts are equal after lower-casing A to Z.

    Returns one row per input row: ``doc`` (a struct of the ``carry`` columns,
    by default all, so no name can clash), ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Of equal texts the row with the smallest (or
    ``keep="largest"``) identifier stays, exactly one even where a row or an
    identifier is repeated. A null text counts as empty; a null identifier
    stays only if its group has no other. An empty table gives no rows.

    Two texts are taken as equal when both their SHA-256 digests and their
    lengths agree, which is checked again at every merge.
    """
    rows, groups = _grouped(docs, id_col, text_col, keep, carry or docs.columns)
    return rows.join(groups, ["run", "digest", "n_bytes"], "left").select(
        "doc",
        F.when(F.col("best").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, keep: str, carry: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows with their digests, and by run the groups that have more than one row, with the ``best`` of each."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    rows = stored(docs.select(
        whole_rows(carry), F.col(id_col).alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"),
        F.monotonically_increasing_id().alias("row")), "digests")

    levels = _levels(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(FAN_IN ** levels)).cast("int"))
    # A null identifier ranks behind all others in either direction.
    if keep == "smallest":
        best, rank = F.min, F.struct(F.col("id").isNull().alias("rank"), "id", "row")
    else:
        best, rank = F.max, F.struct(F.col("id").isNotNull().alias("rank"), "id", "row")

    runs = (rows.groupBy("run", "digest", "n_bytes").agg(best(rank).alias("best"), F.count("*").alias("copies"))
            .withColumn("origins", F.array("run")))
    for _ in range(levels):
        runs = (runs.withColumn("run", F.shiftright("run", FAN_IN_BITS))
                .groupBy("run", "digest", "n_bytes")
                .agg(best("best").alias("best"), F.sum("copies").alias("copies"),
                     F.flatten(F.collect_list("origins")).alias("origins")))

    # Written first: where copies are few, the documents needn't move to meet their groups.
    groups = stored(runs.where("copies > 1").select(
        "digest", "n_bytes", "best", "copies", F.explode("origins").alias("run")), "copies")
    return rows, groups


def _levels(partitions: int) -> int:
    """Rounds needed so that there are at least as many runs as partitions."""
    levels = 1
    while FAN_IN ** levels < partitions:
        levels += 1
    return levels


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged."""
    rows, groups = _grouped(docs, id_col, text_col, keep, docs.columns)
    # Bare row numbers are small beside the texts, which then needn't move.
    dropped = stored(rows.drop("doc").join(groups, ["run", "digest", "n_bytes"]).where("best.row != row")
                     .select("row").sort("row"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
