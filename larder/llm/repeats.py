"""Names that occur more than once among the entries of a very large index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def repeated_names(entries: DataFrame) -> DataFrame:
    """The distinct rows of ``entries`` whose first column has the same value in another row.

    All columns are longs. Rows are sorted by name and stream through their
    tasks, so a name with very many entries takes no memory.
    """
    return entries.repartition(entries.columns[0]).sortWithinPartitions(*entries.columns).mapInArrow(
        _repeated, entries.schema)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, last_repeats = None, False  # the last row waits for its successor
    for batch in batches:
        schema, table = batch.schema, np.array([column.to_numpy() for column in batch.columns])
        if last is not None:
            table = np.concatenate([last, table], axis=1)
        new = np.ones(table.shape[1], dtype=bool)
        new[1:] = (table[:, 1:] != table[:, :-1]).any(axis=0)
        table = table[:, new]
        if not table.shape[1]:
            continue
        same = table[0, 1:] == table[0, :-1]
        repeats = np.concatenate([[last_repeats], same]) | np.concatenate([same, [False]])
        yield _batch(table[:, :-1][:, repeats[:-1]], schema)
        last, last_repeats = table[:, -1:], bool(repeats[-1])
    if last_repeats:
        yield _batch(last, schema)


def _batch(table: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(row) for row in table], schema.names)
