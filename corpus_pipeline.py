"""Documents to training tokens, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written before the next one reads it, so each begins by deleting the intermediate
tables of the stages before. All but the last return the columns of the documents
table. Null and empty texts fail the quality rules; repeated rows and copies leave
one row; an empty table passes through every stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.exact_dedup import drop_duplicates
from larder.llm.host_quality import keep_good
from larder.llm.mixing import cyclic_weights, mix_sources, write_order
from larder.llm.near_dedup import drop_near_duplicates
from larder.llm.piece_codec import encode_documents
from larder.llm.queries import documents, pieces
from larder.llm.scratch import next_stage
from larder.session import work_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the text rules or come from a source that mostly does."""
    with next_stage(spark):
        return keep_good(docs)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest identifier."""
    with next_stage(spark):
        return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest identifier."""
    with next_stage(spark):
        return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every source the same weight in a mix as large as its input.

    A small source is repeated up to twice; documents of a large one may be left
    out. Rows come in training order.
    """
    with next_stage(spark):
        return write_order(mix_sources(docs, lambda sources: cyclic_weights(sources, (1,))))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, in place of its text.

    Columns ``tokens`` and ``n_tokens`` that the documents bring along are replaced.
    """
    with next_stage(spark):
        carried = [c for c in docs.columns if c not in ("text", "tokens", "n_tokens")]
        return encode_documents(docs, pieces(), carry=carried).select(
            "doc.*", F.size("tokens").cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_equal_texts),
    ("near-duplicate dedup", drop_near_copies),
    ("source mix", balance_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    out, docs = work_path(spark, f"pipeline/{uuid.uuid4().hex}"), documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
