"""Remove long passages that occur elsewhere in the corpus.

A byte goes if a stretch of ``LENGTH`` bytes that covers it also starts anywhere
else, in another text or in its own. This is what a suffix array of the corpus,
sorted to that depth, tells. The suffixes are sorted as in bucket-pointer
refinement: a first sort puts them into buckets by their first ``GRAM`` bytes;
the buckets with more than one suffix are refined by the bucket names that stand
at later offsets, and the refined names are used again for the next depth.

Two things let this run over a large corpus. Bucket names are hashes of what the
bucket's suffixes begin with, so all tasks give equal names. And the first sort
takes only anchors: of all starts in a stretch, the one whose first ``GRAM``
bytes have the smallest name. Equal stretches have equal anchors, so a stretch
whose anchor's bucket holds nothing else occurs once, and most of the text is
settled by one entry per fifty bytes. Where all stretches of an anchor are also
equal to another anchor's, as inside a copied passage, they are settled at once;
only the others are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.hashing import mix, prefix_sums, stretches
from larder.llm.repeats import repeated_names
from larder.llm.scratch import stored

LENGTH = 200
GRAM = 100


def bucket_names(text: bytes) -> list[np.ndarray]:
    """Names of the buckets of all suffixes, for the depths 100 and 200."""
    data = np.frombuffer(text, dtype=np.uint8)
    start = np.arange(len(data) - GRAM + 1)
    names, depth = [stretches(prefix_sums(data), start, start + GRAM)], GRAM
    while depth < LENGTH:
        known = names[-1]
        names.append(mix(known[:-depth] * np.uint64(0x9FB21C651E98DF25) + mix(known[depth:])))
        depth *= 2
    return names


def anchors(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all stretches, each with the first and last stretch that it stands for.

    The smallest name in a sliding window, the leftmost of equal ones, found by
    doubling the window.
    """
    width = LENGTH - GRAM + 1
    at, span = np.arange(len(names)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at, span = np.where(names[right] < names[left], right, left), span + step
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return at[first], first, np.append(first[1:], len(at)) - 1


def mark_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``text``, and ``starts`` and ``ends``, the
    byte ranges to remove, in order and apart.

    A null text counts as empty. Of repeated rows, each is the other's
    repetition. Texts are taken as equal by their 64-bit hash and stretches by
    theirs.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    copied = texts.where(F.octet_length("text") >= LENGTH).groupBy("key").agg(F.count("*").alias("n")).where("n > 1")

    entries = texts.select("key", "text").mapInArrow(_anchor_entries, "name long, run long, key long, at long")
    anchored = stored(repeated_names(entries), "anchors")
    runs = anchored.groupBy("name", "run").agg(F.count("*").alias("n"), F.min(F.struct("key", "at")).alias("leader"))
    mixed = runs.groupBy("name").agg(F.count("*").alias("k")).where("k > 1").select("name", F.lit(True).alias("mixed"))
    anchored = stored(anchored.join(runs.join(mixed, "name", "left"), ["name", "run"]).select(
        "key", F.shiftright("at", 16).alias("first"), F.col("at").bitwiseAND((1 << 16) - 1).alias("span"),
        (F.col("n") > 1).alias("settled"),
        (F.col("mixed") & ((F.col("n") == 1) | (F.col("leader") == F.struct("key", "at")))).alias("open")), "runs")

    suspects = texts.select("key", "text").join(
        anchored.where("open").groupBy("key").agg(F.collect_set("first").alias("anchors")), "key")
    stretch = suspects.mapInArrow(_stretch_entries, "name long, key long, at long")
    # ``at`` holds the anchor's first stretch above the start; all repeats at one anchor cover one range.
    ranges = (stored(repeated_names(stretch), "stretches")
              .groupBy("key", F.shiftright("at", 32).alias("anchor"))
              .agg(F.min("at").alias("low"), F.max("at").alias("high")))
    low, high = (F.col(c).bitwiseAND((1 << 32) - 1) for c in ("low", "high"))
    ranges = ranges.select("key", low.alias("start"), (high + LENGTH).alias("end")).union(
        anchored.where("settled").select("key", "first", F.col("first") + F.col("span") + LENGTH))
    ranges = ranges.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    whole = F.when(F.col("n").isNotNull(), F.array(F.struct(
        F.lit(0).cast("long").alias("start"), F.octet_length("text").cast("long").alias("end"))))
    return texts.join(copied, "key", "left").join(ranges, "key", "left").select(
        "id", "text", F.coalesce(whole, "ranges").alias("ranges"))


def _anchor_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = set()
    for batch in batches:
        found = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            text = text.encode()
            if len(text) >= LENGTH and key not in seen:
                seen.add(key)
                grams, whole = bucket_names(text)
                at, first, last = anchors(grams)
                # The first and the last stretch overlap, so together they name all that lies between.
                run = mix(whole[first] * np.uint64(0xC2B2AE3D27D4EB4F) + whole[last]) + (last - first).astype(np.uint64)
                found.append((grams[at].view(np.int64), run.view(np.int64), np.full(len(at), key),
                              (first << 16) | (last - first)))
        yield _entries(found, ["name", "run", "key", "at"])


def _stretch_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches of the wanted anchors. Copies of a text come together and count once."""
    done = None
    for batch in batches:
        for key, text, wanted in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if key == done:
                continue
            done = key
            names = bucket_names(text.encode())
            _, first, last = anchors(names[0])
            shared = np.isin(first, wanted)
            counts = (last - first + 1)[shared]
            start = np.repeat(first[shared] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            yield _entries([(names[-1][start].view(np.int64), np.full(len(start), key),
                             (np.repeat(first[shared], counts) << 32) | start)], ["name", "key", "at"])


def _entries(found: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate(column).astype(np.int64) for column in zip(*found, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns or [np.zeros(0, np.int64)] * len(names)],
                                      names)


def remove_repeats(marked: DataFrame) -> DataFrame:
    """What is left of each marked text: ``id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (ranges removed) and ``kept``, the remaining bytes, joined."""
    return marked.mapInArrow(_cut, f"id {marked.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, "
                                   "n_spans long, kept binary")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
            text, parts, done, spans = text.encode(), [], 0, 0
            for r in sorted(ranges or [], key=lambda r: r["start"]):
                spans += r["start"] > done or not spans
                parts.append(text[done:r["start"]])
                done = max(done, r["end"])
            kept = b"".join([*parts, text[done:]])
            rows.append((len(text), len(text) - len(kept), spans, kept))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *map(pa.array, columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["id", "n_bytes", "n_removed", "n_spans", "kept"])
