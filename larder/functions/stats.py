"""Quantile helpers shared by the segmenting and outlier operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_quantiles(c: Column | str, qs: list[float], weight: Column | str | None = None) -> Column:
    """Exact, linearly interpolated quantiles of a column as an array.

    With ``weight`` each row stands for that many rows (a positive integer),
    which lets pre-aggregated inputs give the same quantiles as the raw rows.
    The aggregate keeps one counter per distinct value, so it suits columns
    with few distinct values; use :func:`approx_quantiles` otherwise.
    """
    col = F.col(c) if isinstance(c, str) else c
    percentages = F.array(*[F.lit(float(q)) for q in qs])
    if weight is None:
        return F.percentile(col, percentages)
    w = F.col(weight) if isinstance(weight, str) else weight
    return F.percentile(col, percentages, w)


def approx_quantiles(c: Column | str, qs: list[float], accuracy: int = 10000) -> Column:
    """Greenwald-Khanna quantiles with relative rank error about 1/accuracy."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, [float(q) for q in qs], accuracy)


def with_scalars(df: DataFrame, **scalars: Column) -> DataFrame:
    """Adds one-value columns (typically scalar subqueries) under the given names.

    Higher-order functions cannot hold subqueries, so a small lookup value
    such as a bounded map is first projected as a column and the lambda
    refers to that column.
    """
    return df.select("*", *[c.alias(name) for name, c in scalars.items()])


def explode_values(df: DataFrame, array: Column, name: str, *keep: str) -> DataFrame:
    """One row per element of ``array`` (empty and null arrays give none).

    Written as ``explode_outer`` plus a null filter on the generated column:
    a plain ``explode`` makes the optimizer add ``size(array) > 0`` below the
    generator, which copies the whole expression that builds the array
    (a parse, a lookup) and evaluates it twice per row.
    """
    return df.select(*keep, F.explode_outer(array).alias(name)).filter(F.col(name).isNotNull())
