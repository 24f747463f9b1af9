"""Jobs over a folder of corpus tables, one per operator.

Each takes ``(spark, folder)`` and reads a whole table, most of them ``documents``,
with one row per document in the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.byte_classifier import score_documents, train_on
from larder.llm.divergence import audit_sources
from larder.llm.exact_dedup import mark_duplicates
from larder.llm.host_quality import apply_host_verdicts, measure
from larder.llm.line_dedup import drop_repeated_lines
from larder.llm.mixing import cyclic_weights, mix_sources
from larder.llm.near_dedup import link_components
from larder.llm.piece_codec import decode_tokens, encode_documents
from larder.llm.pieces import Pieces, load_pieces
from larder.llm.pseudonyms import pseudonymize
from larder.llm.repeated_text import mark_repeats, remove_repeats
from larder.llm.scratch import stored
from larder.llm.token_counts import count_tokens
from larder.llm.whitening import fit_whitening, usable, whiten

# Stands in for the secret that a real run takes from its own configuration.
EXAMPLE_KEY = "example key"
PIECE_MODEL = "piece_bpe_32k.model"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def pieces(tokenizer_dir: str | None = None) -> Pieces:
    """The piece model in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return load_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest identifier."""
    marked = mark_duplicates(documents(spark, folder), keep="largest", carry=["doc_id"])
    return marked.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document, and whether it and its source pass the quality rules."""
    measured = stored(measure(documents(spark, folder), carry=["doc_id", "source"]), "measured")
    return apply_host_verdicts(measured).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes of every document, with sources weighted 3, 1, 2 in turn."""
    mixed = mix_sources(documents(spark, folder), lambda sources: cyclic_weights(sources, (3, 1, 2)), share=1.5,
                        carry=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("shards")).alias("taken"), "shards")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(documents(spark, folder), pieces(), carry=["doc_id"]).select("doc.doc_id", "n_tokens")


def piece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    model = pieces()
    encoded = encode_documents(documents(spark, folder), model, carry=["doc_id"])
    return decode_tokens(encoded, model).select(
        "doc.doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", "text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, learnt from two thirds of the labels.

    The third of the identifiers whose CRC-32 leaves a remainder of 1 is held
    out, to measure the classifier on documents that it has not seen.
    """
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    net = train_on(docs, labels.where(~held_out))
    return score_documents(docs, net, carry=["doc_id"]).select("doc.*", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, named by its smallest identifier."""
    return link_components(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that occur elsewhere are removed."""
    return remove_repeats(mark_repeats(documents(spark, folder))).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def private_data(spark: SparkSession, folder: str, key: str = EXAMPLE_KEY) -> DataFrame:
    """Every document with its card and phone numbers, dates and addresses under pseudonyms."""
    return pseudonymize(documents(spark, folder), key, carry=["doc_id"]).select("doc.doc_id", "text", "n_replaced")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that match an earlier one."""
    return drop_repeated_lines(documents(spark, folder), carry=["doc_id"]).select(
        "doc.doc_id", "n_lines", "n_removed", "text")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of a language are apart, and the words that set each one apart."""
    return audit_sources(documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight strongest components of all, each scaled to variance 1.

    ``deviation`` is null where it doesn't fit a long, which takes hundreds of millions of rows.
    """
    rows = usable(spark.read.parquet(f"{folder}/embeddings.parquet"), carry=["vec_id"])
    fit = fit_whitening(rows)
    return whiten(rows, fit).select(
        "doc.vec_id", "component", F.lit(fit.n if fit else 0).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"), "whitened",
        "explained", F.lit(fit.identity_error if fit else 0.0).alias("identity_error"))
