"""Quoted UTF-8 CSV with a header, as spreadsheet exports write it.

Fields may hold commas, doubled quotes and line breaks inside quotes, so the
reader runs in ``multiLine`` mode. Such a file cannot be split between tasks:
read a large export once and keep it as Parquet (see
:mod:`larder.sources.written`). Missing-value tokens are applied after the
read, because Spark's reader takes only one ``nullValue``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.text import py_strip

# Cell texts (after trimming) read as missing values.
CSV_MISSING_TOKENS = ["", "NA", "N/A", "n/a", "null", "None", "NaN", "nan"]

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    # Keep every character of a text cell; missing tokens are handled below.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "\u0000",
}


def null_missing_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn cells whose trimmed text is a missing token into null; other cells stay as read."""
    text_cols = columns if columns is not None else [f.name for f in df.schema.fields
                                                      if isinstance(f.dataType, T.StringType)]
    out = []
    for c in df.columns:
        if c in text_cols:
            out.append(F.when(~py_strip(F.col(f"`{c}`")).isin(CSV_MISSING_TOKENS), F.col(f"`{c}`")).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _infer_types(df: DataFrame) -> dict[str, T.DataType]:
    """Per text column, the narrowest of bigint, double or string that every
    non-missing cell converts to (one aggregate pass)."""
    checks = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        checks += [F.count_if(col.isNotNull() & col.try_cast("bigint").isNull()).alias(c + "\u0000l"),
                   F.count_if(col.isNotNull() & col.try_cast("double").isNull()).alias(c + "\u0000d"),
                   F.count(col).alias(c + "\u0000n")]
    counts = df.agg(*checks).first()
    types = {}
    for c in df.columns:
        if counts[c + "\u0000n"] == 0:
            types[c] = T.StringType()
        elif counts[c + "\u0000l"] == 0:
            types[c] = T.LongType()
        elif counts[c + "\u0000d"] == 0:
            types[c] = T.DoubleType()
        else:
            types[c] = T.StringType()
    return types


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a quoted CSV export.

    Every column is read as text, cells whose trimmed text is a missing token
    become null, and only then are values converted: to the types of
    ``schema`` when given (fields matched by position, a cell that does not
    convert becomes null), else to the narrowest of bigint, double or text
    that all present cells of the column take. So one ``NA`` never turns a
    numeric column into text. A header-only file gives no rows but all
    columns.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        text = null_missing_tokens(reader.schema(_as_text(schema)).csv(path))
        return text.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])
    text = null_missing_tokens(reader.csv(path))
    types = _infer_types(text)
    return text.select(*[F.col(f"`{c}`").try_cast(types[c]).alias(c) for c in text.columns])


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a quoted CSV export (every field quoted, one file per task).

    The folder must not exist yet; exports are never written over.
    """
    (df.write.mode("errorifexists").options(header="true", quoteAll="true", escape='"', quote='"',
                                             encoding="UTF-8", timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
                                             nullValue="", emptyValue='""', ignoreLeadingWhiteSpace="false",
                                             ignoreTrailingWhiteSpace="false")
     .csv(path))
