"""Filling missing recipe features from the most similar recipes, exactly.

A recipe that lacks a feature takes the median of its nearest donors: recipes that
have it, compared by the other features that both have. Donors with equal values
count together. They are looked up in a grid around the recipe, whose cells widen
round by round until five donors lie within reach, so no recipe meets all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.prepare import FEATURES
from larder.sources.written import write_once

DONORS = 5
WIDER = 16.0
# What donors and recipes are compared by: both other features, or one that only the donor or also the recipe has alone.
COMPARED = {"both": (True, True), "first alone": (True, False), "second alone": (False, True),
            "first": (True, False), "second": (False, True)}
QUERY = ["feature", "qa", "qb"]


def impute_features(recipes: DataFrame, donors: int = DONORS) -> DataFrame:
    """``(recipe_id, minutes, n_steps, n_ingredients, imputed)``: one row per recipe in the analysis schema.

    The nearest donors are the ``donors`` with the smallest distance (root of the
    mean squared difference) and all as near as the last of them. Without any, the
    median of all given values is taken, if there is one. ``imputed`` counts what
    was filled. Given values stay and only they serve.
    """
    rows = write_once(recipes.select("recipe_id", *FEATURES).dropDuplicates(["recipe_id"]))
    others = {f: [o for o in FEATURES if o != f] for f in FEATURES}
    long = rows.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"), F.col(a).alias("a"), F.col(b).alias("b"))
        for f, (a, b) in others.items()])))
    given, missing = long.where("value is not null"), long.where("value is null").select(
        "feature", F.col("a").alias("qa"), F.col("b").alias("qb")).distinct()
    filled = _nearest(_comparable(given), write_once(missing), rows, donors)

    medians = given.groupBy("feature").agg(F.median("value").alias("median"))
    whole = medians.select(F.map_from_entries(F.collect_list(F.struct("feature", "median"))).alias("m")).scalar()
    out = rows.withColumn("medians", whole)
    for f, (a, b) in others.items():
        own = filled.where(F.col("feature") == f).select(F.col("qa").alias("ka"), F.col("qb").alias("kb"), F.col("fill").alias(f"fill_{f}"))
        out = out.join(own, F.col(f).isNull() & F.col(a).eqNullSafe(F.col("ka")) & F.col(b).eqNullSafe(F.col("kb")), "left").drop("ka", "kb")
    values = {f: F.coalesce(F.col(f), F.col(f"fill_{f}"), F.try_element_at("medians", F.lit(f))) for f in FEATURES}
    counted = sum((F.col(f).isNull() & value.isNotNull()).cast("int") for f, value in values.items())
    return out.select("recipe_id", *[value.alias(f) for f, value in values.items()], counted.alias("imputed"))


def _kept(kind: Column, place: int, value: str) -> Column:
    """A coordinate where this kind of comparison uses it, else null."""
    return F.when(kind.isin([k for k, used in COMPARED.items() if used[place]]), F.col(value))


def _comparable(given: DataFrame) -> DataFrame:
    """Donors by what they can be compared by: ``feature``, ``kind``, ``a``, ``b``, ``value`` and their number ``n``."""
    a, b = F.col("a").isNotNull(), F.col("b").isNotNull()
    kinds = F.array_compact(F.array(
        F.when(a & b, "both"), F.when(a & ~b, "first alone"), F.when(~a & b, "second alone"), F.when(a, "first"), F.when(b, "second")))
    kind = F.col("kind")
    return write_once(given.withColumn("kind", F.explode(kinds))
                      .groupBy("feature", "kind", _kept(kind, 0, "a").alias("a"), _kept(kind, 1, "b").alias("b"), "value")
                      .agg(F.count("*").alias("n")))


def _nearest(comparable: DataFrame, missing: DataFrame, rows: DataFrame, donors: int) -> DataFrame:
    """``(feature, qa, qb, fill)`` for all missing values that have donors."""
    a, b, kind = F.col("qa").isNotNull(), F.col("qb").isNotNull(), F.col("kind")
    kinds = (F.when(a & b, F.array(F.lit("both"), F.lit("first alone"), F.lit("second alone")))
             .when(a, F.array(F.lit("first"))).when(b, F.array(F.lit("second"))))
    looks = missing.withColumn("kind", F.explode(kinds)).select(
        *QUERY, "kind", _kept(kind, 0, "qa").alias("la"), _kept(kind, 1, "qb").alias("lb"))
    ends = rows.agg(*[F.max(F.abs(f)).alias(f) for f in FEATURES]).first()
    span = 2 * max([float(end) for end in ends if end is not None], default=0.0)

    reach, done, open_looks = 1.0, None, looks
    while True:
        found = write_once(_within(comparable, open_looks, reach))
        last = reach >= span
        counts = found.groupBy(*QUERY).agg(F.sum("n").alias("donors"))
        settled = counts if last else counts.where(F.col("donors") >= donors)
        fills = write_once(_fills(_matching(found, settled, "left_semi"), donors))
        done = fills if done is None else done.union(fills)
        if last:
            return done
        open_looks = write_once(_matching(open_looks, fills, "left_anti"))
        reach *= WIDER


def _matching(df: DataFrame, queries: DataFrame, how: str) -> DataFrame:
    keys = queries.select(*[F.col(c).alias(f"of_{c}") for c in QUERY])
    return df.join(keys, (F.col("feature") == F.col("of_feature")) & F.col("qa").eqNullSafe(F.col("of_qa"))
                   & F.col("qb").eqNullSafe(F.col("of_qb")), how)


def _within(comparable: DataFrame, looks: DataFrame, reach: float) -> DataFrame:
    """Donors no farther than ``reach``, with their squared distance ``far``."""
    width = 1.5 * reach  # a mean over two features can hide 1.42 times the distance in one
    cell = lambda c: F.coalesce(F.floor(F.col(c) / width), F.lit(0))
    around = lambda c: F.when(F.col(c).isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(cell(c) - 1, cell(c) + 1))
    wide = looks.withColumn("ca", F.explode(around("la"))).withColumn("cb", F.explode(around("lb")))
    held = comparable.withColumns({"ca": cell("a"), "cb": cell("b")})
    square = lambda x, y: F.coalesce((F.col(x) - F.col(y)) * (F.col(x) - F.col(y)), F.lit(0.0))
    far = (square("a", "la") + square("b", "lb")) / F.when(F.col("kind") == "both", 2.0).otherwise(1.0)
    return (wide.join(held, ["feature", "kind", "ca", "cb"]).withColumn("far", far).where(F.col("far") <= reach * reach)
            .groupBy(*QUERY, "far", "value").agg(F.sum("n").alias("n")))


def _fills(found: DataFrame, donors: int) -> DataFrame:
    """The median of each missing value's nearest donors, all as near as the last one included."""
    rings = found.groupBy(*QUERY, "far").agg(F.sum("n").alias("n"))
    inside = F.sum("n").over(Window.partitionBy(*QUERY).orderBy("far").rowsBetween(Window.unboundedPreceding, -1))
    rings = rings.withColumn("inside", F.coalesce(inside, F.lit(0))).where(F.col("inside") < donors)
    limits = rings.groupBy(*QUERY).agg(F.max("far").alias("limit")).select(
        F.col("feature").alias("f"), F.col("qa").alias("ka"), F.col("qb").alias("kb"), "limit")
    near = found.join(limits, (F.col("feature") == F.col("f")) & F.col("qa").eqNullSafe(F.col("ka"))
                      & F.col("qb").eqNullSafe(F.col("kb")) & (F.col("far") <= F.col("limit")))
    return near.groupBy(*QUERY).agg(F.percentile("value", F.lit(0.5), F.col("n")).alias("fill"))
