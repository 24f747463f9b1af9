"""Column expressions on document text that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

# Words are what stands between ASCII white space: space, tab, line feed,
# vertical tab, form feed and carriage return.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def words(text: Column) -> Column:
    """The words of a text, in order; no words for a null or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words, as a long; 0 for a null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def whole_rows(columns: list[str]) -> Column:
    """The columns as one struct ``doc``, in which no name can clash with an operator's own."""
    return F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in columns]).alias("doc")


def beside_doc(rows: DataFrame, column: str) -> StructType:
    """Schema of ``doc`` as it is in ``rows``, whatever its names hold, and one more column such as ``n long``."""
    name, kind = column.split(" ")
    return StructType([rows.schema["doc"], StructField(name, DataType.fromDDL(kind))])
