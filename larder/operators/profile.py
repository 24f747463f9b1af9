"""Table profiling and data-quality audits.

Every figure of a table comes from one aggregate over it (a single scan with
per-task partial results), whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _null_counts(df: DataFrame, columns: list[str]) -> list:
    return [F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in columns]


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows, columns, missing cells and ``name:type`` list.

    An empty string or empty list is a value, not a missing cell.
    """
    parts = []
    for name, df in tables.items():
        types = [f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields]
        nulls = [F.count_if(F.col(f"`{c}`").isNull()) for c in df.columns]
        missing = sum(nulls[1:], nulls[0]) if nulls else F.lit(0)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), missing.cast("bigint").alias("missing_cells"))
                     .select(F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"),
                             "missing_cells", F.array(*[F.lit(t) for t in types]).cast("array<string>")
                             .alias("column_types")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_column_profile(recipes: DataFrame) -> DataFrame:
    """Headline figures of a recipe table, each present column only.

    ``with_ingredients`` counts non-null lists, ``distinct_names`` distinct
    non-null names (exact text), and the means skip nulls.
    """
    cols = set(recipes.columns)

    def pick(name, expr, dtype):
        return (expr if name in cols else F.lit(None).cast(dtype))

    return recipes.agg(
        pick("ingredients", F.count("ingredients"), "bigint").alias("with_ingredients"),
        pick("name", F.count_distinct("name"), "bigint").alias("distinct_names"),
        pick("minutes", F.avg("minutes"), "double").alias("mean_minutes"),
        pick("n_steps", F.avg("n_steps"), "double").alias("mean_n_steps"))


INTERACTION_REQUIRED = ["rating", "recipe_id", "user_id"]
RECIPE_REQUIRED = ["id", "minutes", "n_steps", "n_ingredients"]


def critical_null_audit(interactions: DataFrame, recipes: DataFrame) -> DataFrame:
    """Null counts of the columns the analysis needs, and a pass flag.

    Interactions: rating, recipe_id, user_id and every column whose name
    contains ``date`` (any case). Recipes: id and the three features. An
    absent column is reported with ``absent`` true and 0 nulls.
    """
    date_cols = [c for c in interactions.columns if "date" in c.lower() and c not in INTERACTION_REQUIRED]
    checks = [("interactions", interactions, INTERACTION_REQUIRED + date_cols), ("recipes", recipes, RECIPE_REQUIRED)]
    parts = []
    for name, df, wanted in checks:
        present = [c for c in wanted if c in df.columns]
        counts = df.agg(*_null_counts(df, present)) if present else df.sparkSession.range(1).select()
        entries = [F.struct(F.lit(c).alias("column_name"),
                            (F.col(f"`{c}`") if c in present else F.lit(0)).cast("bigint").alias("nulls"),
                            F.lit(c not in present).alias("absent")) for c in wanted]
        parts.append(counts.select(F.lit(name).alias("table_name"), F.explode(F.array(*entries)).alias("e"))
                     .select("table_name", "e.column_name", "e.nulls", "e.absent"))
    rows = parts[0].unionByName(parts[1])
    return rows.withColumn("passed", F.sum("nulls").over(Window.partitionBy()) == 0)


def null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns with at least one null: count and percent of the table's rows."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *_null_counts(df, df.columns))
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("nulls")) for c in df.columns]
        parts.append(counts.select(F.lit(name).alias("table_name"), "_rows", F.explode(F.array(*entries)).alias("e"))
                     .select("table_name", "e.column_name", "e.nulls",
                             F.try_divide(F.lit(100.0) * F.col("e.nulls"), F.col("_rows")).alias("null_pct")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("nulls") > 0)


def preview(df: DataFrame, order_by: str = "id", n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``order_by`` value, in that order (a top-k)."""
    return df.orderBy(F.asc_nulls_last(order_by)).limit(n)
