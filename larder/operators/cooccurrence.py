"""Co-occurrence of top ingredient items across baskets.

Row ``a`` of the co-occurrence matrix is the sum, over the baskets holding
item ``a``, of the basket's item-indicator vector. It is accumulated in its
sparse form: for every item a basket holds, the basket's own item indices
are counted under that item, with a native aggregate that combines partially
in each task (a staple held by most baskets is reduced map-side to at most
one partial count per other item before the shuffle). A basket holds at most
``n_items`` distinct top items after canonicalisation, so its share of the
work is bounded by the analysis parameter, never by the data; the dense
rows are assembled afterwards from at most ``n_items**2`` counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.stats import explode_values, with_scalars


def _index_lookup(top: DataFrame):
    """Scalar map ``item -> item_index``, largest groups first (keys are looked up in order)."""
    ordered = F.array_sort(F.collect_list(F.struct("item_index", "item")))
    return top.select(F.map_from_entries(F.transform(ordered, lambda e: F.struct(e["item"], e["item_index"])))).scalar()


def _item_count(top: DataFrame):
    return top.select(F.count(F.lit(1))).scalar()


def cooccurrence_rows(baskets: DataFrame, top: DataFrame) -> DataFrame:
    """``(item_index, counts)``: matrix rows of the items that occur in some basket.

    ``baskets`` are ``(id, items)`` with distinct top items per basket. The
    diagonal (the item's own basket count) is set to 0.
    """
    idx = F.array_sort(F.filter(F.transform("items", lambda i: F.try_element_at(F.col("_lookup"), i)),
                                lambda x: x.isNotNull()))
    sized = with_scalars(baskets, _lookup=_index_lookup(top), _n=_item_count(top).cast("int"))
    # Explodes go through explode_values: no filter on the derived arrays may
    # be pushed below the projection that builds them (it would evaluate the
    # parse and the lookups twice).
    held = explode_values(sized.select(idx.alias("idx"), "_n"), F.col("idx"), "item_index", "idx", "_n")
    # Each pair is counted once, under its first item, and mirrored afterwards.
    later = F.filter("idx", lambda j: j > F.col("item_index"))
    pairs = explode_values(held, later, "j", "item_index", "_n").groupBy("item_index", "j", "_n").agg(
        F.count(F.lit(1)).alias("n"))
    both = F.array(F.struct("item_index", "j"), F.struct(F.col("j").alias("item_index"), F.col("item_index").alias("j")))
    rows = pairs.select("_n", "n", F.inline(both)).groupBy("item_index", "_n").agg(F.map_from_entries(F.collect_list(F.struct("j", "n"))).alias("m"))
    counts = F.transform(F.sequence(F.lit(0), F.col("_n") - 1),
                         lambda j: F.coalesce(F.try_element_at(F.col("m"), j), F.lit(0)).cast("bigint"))
    return rows.select(F.col("item_index").cast("int").alias("item_index"), counts.alias("counts"))


def cooccurrence_matrix(baskets: DataFrame, top: DataFrame) -> DataFrame:
    """``(item_index, item, counts)``: the dense symmetric matrix in top-item order.

    Items with no pairs keep an all-zero row; the diagonal is 0.
    """
    n = _item_count(top)
    rows = cooccurrence_rows(baskets, top)
    zeros = F.array_repeat(F.lit(0).cast("bigint"), n.cast("int"))
    return (top.select("item_index", "item").join(rows, "item_index", "left")
            .select("item_index", "item", F.coalesce("counts", zeros).alias("counts")))


def pairs_from_matrix(matrix: DataFrame) -> DataFrame:
    """``(item_a, item_b, n)``: each unordered pair with ``n >= 1`` once,
    ``item_a < item_b`` by code point."""
    names = F.sort_array(F.collect_list(F.struct("item_index", "item"))).alias("names")
    items = matrix.select(names).scalar()
    cells = matrix.select(F.col("item").alias("a"), "item_index", F.posexplode("counts").alias("j", "n"))
    cells = cells.filter((F.col("j") > F.col("item_index")) & (F.col("n") >= 1))
    other = F.element_at(items, F.col("j") + 1)["item"]
    return cells.select(F.least("a", other).alias("item_a"), F.greatest("a", other).alias("item_b"),
                        F.col("n").cast("bigint").alias("n"))


def cooccurrence_pairs(baskets: DataFrame, top: DataFrame) -> DataFrame:
    """``(item_a, item_b, n)``: baskets holding both items, for every pair seen."""
    return pairs_from_matrix(cooccurrence_matrix(baskets, top))


def matrix_stats(top: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row: items, total over pairs, non-zero pairs and sparsity in percent."""
    items = _item_count(top)
    stats = pairs.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
                      F.count(F.lit(1)).alias("nonzero_pairs"))
    possible = items * (items - 1) / F.lit(2.0)
    sparsity = F.when(items >= 2, F.lit(100.0) * (F.lit(1.0) - F.col("nonzero_pairs") / possible))
    return stats.select(items.alias("items"), "total", "nonzero_pairs", sparsity.alias("sparsity"))


def pair_strength(pairs: DataFrame) -> DataFrame:
    """Each pair scored against the strongest, the mean and the median pair.

    ``tier`` is ``very frequent`` at twice the median or more, ``common`` at the
    median or more, else ``rare``. The pair table has at most
    ``items * (items - 1) / 2`` rows, so its statistics are one small aggregate.
    """
    s = pairs.select(F.struct(F.max("n").alias("mx"), F.avg("n").alias("mean"),
                              F.percentile("n", 0.5).alias("median")).alias("s")).scalar()
    n = F.col("n")
    tier = (F.when(n >= F.lit(2) * s["median"], "very frequent").when(n >= s["median"], "common").otherwise("rare"))
    return pairs.select("item_a", "item_b", "n", (F.lit(100.0) * n / s["mx"]).alias("pct_of_max"),
                        (n / s["mean"]).alias("ratio_to_mean"), tier.alias("tier"))


def requested_pair_strength(pairs: DataFrame, requested: DataFrame) -> DataFrame:
    """Strength figures for chosen ``(item_a, item_b)`` pairs, in either order.

    A requested pair that never co-occurs gets ``n = 0`` and tier ``none``;
    when no pair co-occurs at all the score figures and the tier are null.
    The scored pairs are at most ``items * (items - 1) / 2`` rows, so they
    are broadcast to the requested list.
    """
    wanted = requested.select(F.least("item_a", "item_b").alias("item_a"),
                              F.greatest("item_a", "item_b").alias("item_b")).distinct()
    scored = pair_strength(pairs)
    stats = pairs.select(F.struct(F.max("n").alias("mx"), F.avg("n").alias("mean")).alias("s")).scalar()
    joined = wanted.join(F.broadcast(scored), ["item_a", "item_b"], "left")
    n = F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
    return joined.select(
        "item_a", "item_b", n.alias("n"),
        F.coalesce("pct_of_max", F.lit(100.0) * n / stats["mx"]).alias("pct_of_max"),
        F.coalesce("ratio_to_mean", n / stats["mean"]).alias("ratio_to_mean"),
        F.when(F.col("tier").isNotNull(), F.col("tier")).when(stats["mx"].isNotNull(), F.lit("none")).alias("tier"))
