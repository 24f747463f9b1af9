"""A quality classifier on the raw bytes of a text.

A small convolutional network in numpy: every filter looks at a few bytes in a
row, at every place of the text; its strongest answer anywhere counts (max
pooling), and a logistic layer combines the answers into one probability. Long
texts are read in overlapping chunks, so every byte is seen and memory stays
bounded. The network is trained on a bounded sample and then scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.text import beside_doc, whole_rows

WIDTH = 5
FILTERS = 16
CHUNK_BYTES = 1 << 16
# Labelled documents that training takes at most, each with its whole text.
TRAINING_DOCS = 3000
EPOCHS = 12
BATCH = 32
LEARNING_RATE = 0.01
DECAY = 1e-4


@dataclass(frozen=True)
class ByteNet:
    """``filters[k, b]`` is what byte ``b`` adds to each filter at place ``k``."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def pool(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer, and where it is."""
        best, where = np.full(len(self.bias), -np.inf, dtype=np.float32), np.zeros(len(self.bias), dtype=np.int64)
        for start in range(0, len(text) - WIDTH + 1, CHUNK_BYTES):
            chunk = text[start:start + CHUNK_BYTES + WIDTH - 1]
            n = len(chunk) - WIDTH + 1
            answers = self.filters[0][chunk[:n]]
            for k in range(1, WIDTH):
                answers += self.filters[k][chunk[k:k + n]]
            at = answers.argmax(axis=0)
            top = answers[at, np.arange(len(at))]
            better = top > best
            best[better], where[better] = top[better], at[better] + start
        return best + self.bias, where

    def score(self, text: str | None) -> float:
        """Probability that the text has label 1."""
        answers, _ = self.pool(as_bytes(text))
        return float(1 / (1 + np.exp(-np.clip(np.maximum(answers, 0) @ self.weights + self.offset, -30, 30))))


def as_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes, with zeros after texts shorter than a filter."""
    return np.frombuffer((text or "").encode("utf-8", "replace").ljust(WIDTH, b"\0"), dtype=np.uint8)


def train(texts: list[str | None], labels: list[int], seed: int = 5) -> ByteNet:
    """Fit a network by Adam on the log loss.

    Only the places that won the pooling pass a gradient back. Without texts
    the network answers 0.5; with one label only, close to that label.
    """
    rng = np.random.default_rng(seed)
    share = (sum(labels) + 1) / (len(labels) + 2)
    parts = [rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
             rng.normal(0, 0.3, FILTERS).astype(np.float32), np.array([np.log(share / (1 - share))], np.float32)]
    first, second, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    data = [as_bytes(t) for t in texts]
    columns = np.arange(FILTERS)
    for _ in range(EPOCHS if data else 0):
        order = rng.permutation(len(data))
        for start in range(0, len(order), BATCH):
            grads, net = [np.zeros_like(p) for p in parts], ByteNet(parts[0], parts[1], parts[2], float(parts[3][0]))
            chosen = order[start:start + BATCH]
            for i in chosen:
                answers, where = net.pool(data[i])
                active = np.maximum(answers, 0)
                error = 1 / (1 + np.exp(-np.clip(active @ parts[2] + parts[3][0], -30, 30))) - labels[i]
                back = error * parts[2] * (answers > 0)
                for k in range(WIDTH):
                    grads[0][k, data[i][where + k], columns] += back
                grads[1] += back
                grads[2] += error * active
                grads[3] += error
            step += 1
            for p, g, m, v in zip(parts, grads, first, second, strict=True):
                g = g / len(chosen) + DECAY * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= LEARNING_RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ByteNet(parts[0], parts[1], parts[2], float(parts[3][0]))


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "quality", max_docs: int = TRAINING_DOCS) -> ByteNet:
    """Fit a network to a random sample of at most ``max_docs`` labelled documents.

    Rows without a label are left out. The sample is the same on every run.
    """
    sample = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_docs))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(sample), "id").select("id", "text", "label").collect())
    rows.sort(key=lambda r: (r["id"], r["text"] or ""))
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def score_documents(docs: DataFrame, net: ByteNet, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """One row per input row: ``doc`` (a struct of the ``carry`` columns, by
    default all) and ``score``, from 0 to 1. A null text scores as an empty one."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "score": [net.score(text) for text in batch["text"]]})

    rows = docs.select(whole_rows(carry or docs.columns), F.col(text_col).alias("text"))
    return rows.mapInPandas(score, beside_doc(rows, "score double"))
