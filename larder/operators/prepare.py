"""Preparing the review fact: conforming, joining and filtering outliers.

Two forms of the joined fact are used:

* **row level** - every review joined to its recipe's features, for the
  outputs that keep review rows (:func:`enrich_interactions`,
  :func:`filter_outliers`);
* **grouped** - reviews counted per ``(recipe_id, rating)`` before the join
  (:func:`review_groups`). Every feature the outlier filter and the
  per-recipe aggregate look at is constant inside such a group, so quantiles
  (weighted), filters and means computed on the groups equal those on the
  rows, while the shuffle carries a handful of rows per recipe instead of
  every review, and the most reviewed recipe no longer weighs on one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.stats import exact_quantiles
from larder.functions.text import count_list_items
from larder.operators.joins import heavy_keys, skew_split_left_join

FEATURES = ["minutes", "n_steps", "n_ingredients"]
OUTLIER_FEATURES = FEATURES + ["rating"]
LIST_COLUMN_ALIASES = ["ingredients", "recipe_ingredient_parts", "ingredients_list"]


def _as_double(c: str) -> Column:
    """Cast to double and turn NaN into null, so NaN counts as missing."""
    d = F.col(c).cast("double")
    return F.when(~F.isnan(d), d)


def find_list_column(columns: list[str]) -> str | None:
    """First present ingredient list column among the known aliases."""
    return next((c for c in LIST_COLUMN_ALIASES if c in columns), None)


def derive_item_count(recipes: DataFrame, source: str = "ingredients") -> DataFrame:
    """``(id, item_count)``: entries of each recipe's ingredient text, counted
    without parsing (see :func:`larder.functions.text.count_list_items`)."""
    return recipes.select("id", count_list_items(F.col(source)).alias("item_count"))


def conform_schema(recipes: DataFrame) -> DataFrame:
    """Recipes in the analysis schema.

    ``id`` becomes ``recipe_id``; the three numeric features become doubles
    with NaN as null; the first present list column is output as
    ``ingredients``. When ``n_ingredients`` is absent it is derived from the
    list text. Other columns are dropped; every row is kept.
    """
    cols = recipes.columns
    key = "recipe_id" if "recipe_id" in cols else "id"
    if key not in cols:
        raise KeyError("recipes have neither recipe_id nor id")
    list_col = find_list_column(cols)
    out = [F.col(key).cast("bigint").alias("recipe_id"),
           (F.col("name") if "name" in cols else F.lit(None).cast("string")).alias("name")]
    for f in FEATURES:
        if f in cols:
            out.append(_as_double(f).alias(f))
        elif f == "n_ingredients" and list_col is not None:
            out.append(count_list_items(F.col(list_col)).cast("double").alias(f))
        else:
            out.append(F.lit(None).cast("double").alias(f))
    out.append((F.col(list_col).cast("string") if list_col else F.lit(None).cast("string")).alias("ingredients"))
    return recipes.select(*out)


def recipe_features(recipes: DataFrame, with_name: bool = True) -> DataFrame:
    """``(recipe_id, [name,] minutes, n_steps, n_ingredients)`` of each recipe row."""
    conformed = conform_schema(recipes)
    cols = ["recipe_id"] + (["name"] if with_name else []) + FEATURES
    return conformed.select(*cols).filter(F.col("recipe_id").isNotNull())


def review_groups(interactions: DataFrame) -> DataFrame:
    """Reviews counted per ``(recipe_id, rating)``: ``(recipe_id, rating, n)``.

    Null keys and null ratings form groups of their own. The aggregation is
    combined map-side, so a very popular recipe costs one row per task.
    """
    if "recipe_id" not in interactions.columns:
        raise KeyError("interactions have no recipe_id column")
    rating = _as_double("rating") if "rating" in interactions.columns else F.lit(None).cast("double")
    return (interactions.select(F.col("recipe_id").cast("bigint").alias("recipe_id"), rating.alias("rating"))
            .groupBy("recipe_id", "rating").agg(F.count(F.lit(1)).alias("n")))


def joined_groups(interactions: DataFrame, recipes: DataFrame) -> DataFrame:
    """Review groups left-joined to recipe features, one row per match.

    A recipe stored twice doubles its groups, exactly as it doubles joined
    review rows. Columns: recipe_id, rating, n, minutes, n_steps, n_ingredients.
    """
    return review_groups(interactions).join(recipe_features(recipes, with_name=False), "recipe_id", "left")


def groups_of_joined(reviews: DataFrame) -> DataFrame:
    """Weighted groups, as :func:`joined_groups` gives them, of reviews that carry their recipe's features.

    Without a column ``n_ingredients`` the entries of the ingredient list are
    counted, once for each group and not for each review.
    """
    listed = None if "n_ingredients" in reviews.columns else find_list_column(reviews.columns)
    if listed is None and "n_ingredients" not in reviews.columns:
        raise KeyError("reviews have neither n_ingredients nor an ingredient list")
    size = _as_double("n_ingredients") if listed is None else F.col(listed)
    groups = reviews.select(
        F.col("recipe_id").cast("bigint").alias("recipe_id"), *[_as_double(c).alias(c) for c in ("rating", "minutes", "n_steps")],
        size.alias("size")).groupBy("recipe_id", "rating", "minutes", "n_steps", "size").agg(F.count(F.lit(1)).alias("n"))
    counted = F.col("size") if listed is None else count_list_items(F.col("size")).cast("double")
    return groups.select("recipe_id", "rating", "n", "minutes", "n_steps", counted.alias("n_ingredients"))


def enrich_interactions(interactions: DataFrame, recipes: DataFrame, counts: DataFrame | None = None,
                        keep_salt: bool = False) -> DataFrame:
    """Every review joined to its recipe's name and features (row level).

    Left join on ``recipe_id = id``, once per matching recipe row; reviews
    without a match keep null recipe columns. ``rating`` becomes a double.
    Heavy recipes are spread over several tasks
    (:func:`larder.operators.joins.skew_split_left_join`). ``counts`` may pass
    ready ``(recipe_id, n)`` review counts for the heavy-key test. ``keep_salt``
    adds the column ``_salt``, for another join by ``recipe_id``.
    """
    fact = interactions.select(
        F.col("user_id").cast("bigint").alias("user_id"), F.col("recipe_id").cast("bigint").alias("recipe_id"),
        F.col("date").cast("string").alias("date"), _as_double("rating").alias("rating"),
        F.col("review").cast("string").alias("review"))
    dim = recipe_features(recipes, with_name=True)
    if counts is None:
        counts = review_groups(interactions).filter(F.col("recipe_id").isNotNull()) \
            .groupBy("recipe_id").agg(F.sum("n").alias("n"))
    heavy = heavy_keys(counts, "recipe_id")
    joined = skew_split_left_join(fact, dim, "recipe_id", heavy, keep_salt=keep_salt)
    return joined.select("user_id", "recipe_id", "date", "rating", "review", "name", *FEATURES, *["_salt"] * keep_salt)


@dataclass
class OutlierRule:
    """An outlier filter: ``method`` is ``iqr``, ``zscore`` or ``none``."""

    method: str = "iqr"
    k: float = 1.5
    features: tuple[str, ...] = tuple(OUTLIER_FEATURES)


def _present(df: DataFrame, features) -> list[str]:
    return [f for f in features if f in df.columns]


def outlier_bounds(groups: DataFrame, rule: OutlierRule) -> Column | None:
    """Scalar struct of ``<feature>_lo`` / ``<feature>_hi`` bounds.

    Computed from weighted groups (column ``n``), which equals computing them
    over all joined rows. IQR bounds are ``[Q1 - k*IQR, Q3 + k*IQR]`` from
    exact interpolated quartiles; z-score bounds are ``mean -/+ k*std`` with the
    sample standard deviation, and a zero or undefined deviation gives no
    bound. Returns None when the rule filters nothing.
    """
    feats = _present(groups, rule.features)
    if rule.method not in ("iqr", "zscore") or not feats:
        return None
    k = float(rule.k)
    fields = []
    if rule.method == "iqr":
        qs = groups.select(*[exact_quantiles(F.col(f), [0.25, 0.75], F.col("n")).alias(f) for f in feats])
        for f in feats:
            q1, q3 = F.col(f)[0], F.col(f)[1]
            fields += [(q1 - F.lit(k) * (q3 - q1)).alias(f + "_lo"), (q3 + F.lit(k) * (q3 - q1)).alias(f + "_hi")]
        return qs.select(F.struct(*fields)).scalar()
    weight = {f: F.when(F.col(f).isNotNull(), F.col("n")) for f in feats}
    means = groups.select(F.struct(*[
        (F.sum(F.col(f) * F.col("n")) / F.sum(weight[f])).alias(f) for f in feats])).scalar()
    spread = groups.select(*[
        F.sqrt(F.try_divide(F.sum(F.col("n") * (F.col(f) - means[f]) * (F.col(f) - means[f])),
                            F.sum(weight[f]) - F.lit(1))).alias(f) for f in feats])
    for f in feats:
        usable = F.col(f).isNotNull() & (F.col(f) > 0)
        fields += [F.when(usable, means[f] - F.lit(k) * F.col(f)).alias(f + "_lo"),
                   F.when(usable, means[f] + F.lit(k) * F.col(f)).alias(f + "_hi")]
    return spread.select(F.struct(*fields)).scalar()


def outlier_flag(df: DataFrame, bounds: Column | None, rule: OutlierRule) -> Column:
    """True when any feature lies strictly outside its bounds; nulls never flag."""
    if bounds is None:
        return F.lit(False)
    flags = [F.coalesce((F.col(f) < bounds[f + "_lo"]) | (F.col(f) > bounds[f + "_hi"]), F.lit(False))
             for f in _present(df, rule.features)]
    out = flags[0]
    for flag in flags[1:]:
        out = out | flag
    return out


def filter_outliers(rows: DataFrame, groups: DataFrame, rule: OutlierRule) -> DataFrame:
    """Rows of ``rows`` (row-level joined fact) kept by ``rule``.

    Bounds come from ``groups`` (the weighted form of the same rows), so the
    statistics pass reads two columns instead of the whole joined fact.
    """
    bounds = outlier_bounds(groups, rule)
    return rows.filter(~outlier_flag(rows, bounds, rule))


def filter_outlier_groups(groups: DataFrame, rule: OutlierRule) -> DataFrame:
    """Weighted groups kept by ``rule`` (same decisions as on rows)."""
    bounds = outlier_bounds(groups, rule)
    return groups.filter(~outlier_flag(groups, bounds, rule))


def outlier_report(groups: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """One row: rows before and after the filter, features used and share kept.

    ``features_processed`` lists the features with at least one non-null
    value, in the rule's order.
    """
    bounds = outlier_bounds(groups, rule)
    feats = _present(groups, rule.features)
    flagged = groups.withColumn("_out", outlier_flag(groups, bounds, rule))
    seen = [F.when(F.max(F.col(f).isNotNull()), F.lit(f)) for f in feats]
    report = flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("original_rows"),
        F.coalesce(F.sum(F.when(F.col("_out"), F.col("n"))), F.lit(0)).cast("bigint").alias("outliers_removed"),
        F.filter(F.array(*seen), lambda x: x.isNotNull()).alias("features_processed"))
    return report.select(
        "original_rows", "outliers_removed",
        (F.col("original_rows") - F.col("outliers_removed")).alias("final_rows"),
        "features_processed",
        F.try_divide(F.lit(100.0) * (F.col("original_rows") - F.col("outliers_removed")),
                     F.col("original_rows")).alias("kept_pct"))
