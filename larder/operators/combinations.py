"""What the pairs of top items say about single baskets, uploads and nutrition.

The co-occurrence matrix has one row per top item, so its size is set by the
analysis, not by the number of recipes. It reaches every basket as one scalar
value, and each basket is scored where it lies, without a join or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.stats import explode_values, with_scalars

NUTRIENTS = ["calories", "fat", "sugar", "sodium", "protein", "saturated_fat", "carbohydrates"]
_NUMBER = r"\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*"
_NUMBER_LIST = rf"\A\[{_NUMBER}(?:,{_NUMBER}){{{len(NUTRIENTS) - 1}}}\]\z"


def suggest_items(baskets: DataFrame, matrix: DataFrame, n: int = 5) -> DataFrame:
    """``(id, rank, item, score)``: up to ``n`` items that go best with each basket of distinct top items.

    An item's score is the number of times it was combined with the basket's items,
    summed over these. Ties go to the smaller ``item_index``. Items that were never
    combined with any of them aren't suggested, so an empty basket gives no rows.
    """
    rows = matrix.select(F.sort_array(F.collect_list(F.struct("item_index", "item", "counts")))).scalar()
    held = F.transform(F.filter("_rows", lambda r: F.array_contains("items", r["item"])), lambda r: r["item_index"])
    lacking = F.filter("_rows", lambda r: ~F.array_contains("items", r["item"]))
    scored = F.transform(lacking, lambda r: F.struct(
        (-F.aggregate("held", F.lit(0).cast("bigint"), lambda total, i: total + F.get(r["counts"], i))).alias("order"),
        r["item_index"].alias("item_index"), r["item"].alias("item")))
    best = F.slice(F.array_sort(F.filter(scored, lambda s: s["order"] < 0)), 1, n)
    return (with_scalars(baskets, _rows=rows).withColumn("held", held)
            .select("id", F.posexplode(best).alias("at", "s"))
            .select("id", (F.col("at") + 1).cast("int").alias("rank"), "s.item", (-F.col("s.order")).alias("score")))


def pair_lifts(baskets: DataFrame, matrix: DataFrame) -> DataFrame:
    """``(item_index, item, lifts)``: how much more often than by chance each two items share a basket.

    ``lifts`` is in the order of ``item_index``: baskets with both items times all
    baskets, over the product of the two items' own basket counts. It is null for an
    item in no basket.
    """
    whole = lambda c: c.cast("decimal(18,0)")  # products of counts outgrow a long
    held = explode_values(baskets, F.col("items"), "item").groupBy("item").agg(F.count("*").alias("held"))
    rows = matrix.join(held, "item", "left")
    all_held = rows.select(F.transform(F.sort_array(F.collect_list(F.struct("item_index", "held"))),
                                       lambda s: s["held"])).scalar()
    lift = lambda both, other: F.try_divide((whole(both) * whole(F.col("_baskets"))).cast("double"),
                                            (whole(F.col("held")) * whole(other)).cast("double"))
    return (with_scalars(rows, _all_held=all_held, _baskets=baskets.select(F.count("*")).scalar())
            .select("item_index", "item", F.zip_with("counts", "_all_held", lift).alias("lifts")))


def basket_lifts(baskets: DataFrame, lifts: DataFrame) -> DataFrame:
    """``(id, pairs, mean_lift, rarest_a, rarest_b, min_lift)`` of every basket with two items or more.

    ``baskets`` hold distinct items in code-point order; baskets of one ``id`` are
    copies and give one row. Of equally rare pairs the first by code point is named.
    """
    table = F.sort_array(F.collect_list(F.struct("item_index", "item", "lifts")))
    index = lifts.select(F.map_from_entries(F.transform(table, lambda r: F.struct(r["item"], r["item_index"])))).scalar()
    rows = lifts.select(F.transform(table, lambda r: r["lifts"])).scalar()
    held = F.transform("items", lambda i: F.struct(i.alias("item"), F.try_element_at(F.col("_index"), i).alias("at")))
    with_later = lambda a, k: F.transform(F.slice("held", k + 2, F.size("held")), lambda b: F.struct(
        F.get(F.get("_lifts", a["at"]), b["at"]).alias("lift"), a["item"].alias("a"), b["item"].alias("b")))
    one_each = baskets.where(F.size("items") >= 2).groupBy("id").agg(F.min("items").alias("items"))
    scored = (with_scalars(one_each, _index=index, _lifts=rows).withColumn("held", held)
              .select("id", F.flatten(F.transform("held", with_later)).alias("pairs"))
              .withColumn("rarest", F.array_min("pairs")))
    total = F.aggregate("pairs", F.lit(0.0), lambda acc, p: acc + p["lift"])
    return scored.select("id", F.size("pairs").cast("bigint").alias("pairs"), (total / F.size("pairs")).alias("mean_lift"),
                         F.col("rarest.a").alias("rarest_a"), F.col("rarest.b").alias("rarest_b"),
                         F.col("rarest.lift").alias("min_lift"))


def nutrition_values(text: Column) -> Column:
    """The seven numbers of a nutrition text, in the order of :data:`NUTRIENTS`.

    Null unless the text is a bracketed list of exactly seven decimal numbers, each
    within the range of a double.
    """
    numbers = F.transform(F.split(F.regexp_replace(text, r"[\[\]\s]", ""), ","), lambda x: x.try_cast("double"))
    finite = F.forall(numbers, lambda x: F.abs(x) < float("inf"))
    return F.when(text.rlike(_NUMBER_LIST), F.when(finite, numbers))


def pair_nutrition(baskets: DataFrame) -> DataFrame:
    """``(item_a, item_b, n, known, calories, ...)``: mean nutrients of the baskets that hold both items.

    ``baskets`` are ``(items, nutrition)``: distinct items in code-point order and the
    numbers of :func:`nutrition_values`. ``n`` counts all baskets of a pair, ``known``
    those with numbers; the means are over the latter and null when there are none.
    Sums combine in each task, so a task sends one row per pair at most.
    """
    # A plain posexplode would build each basket twice (see explode_values); empty baskets have no later items either.
    first = baskets.select("items", "nutrition", F.posexplode_outer("items").alias("at", "item_a"))
    pairs = explode_values(first, F.slice("items", F.col("at") + 2, F.size("items")), "item_b", "item_a", "nutrition")
    return pairs.groupBy("item_a", "item_b").agg(
        F.count("*").alias("n"), F.count("nutrition").alias("known"),
        *[F.avg(F.get("nutrition", F.lit(i))).alias(name) for i, name in enumerate(NUTRIENTS)])
