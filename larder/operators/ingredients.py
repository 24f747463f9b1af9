"""Ingredient baskets: parsing, term counts, the variant vocabulary and top items.

The flow is: parse every recipe's list text into cleaned terms once, count
terms (a partially combined aggregate, so staples such as salt cost one row
per task), keep a bounded candidate pool of the most frequent terms, group
pool terms by head word, elect a representative per group and keep the top
groups as the items of the co-occurrence analysis.

Everything after the pool works on at most ``pool_size(n_items)`` rows. That
bound is what lets the term-to-representative lookup travel to the baskets as
a scalar subquery (a small map evaluated once) instead of a shuffle join of
the exploded baskets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.stats import explode_values, with_scalars
from larder.functions.text import (
    clean_term, head_word, literal_elements, split_tokens, terms_from_elements,
)
from larder.operators.prepare import find_list_column

DEFAULT_ITEMS = 50
MIN_POOL = 200


def pool_size(n_items: int = DEFAULT_ITEMS) -> int:
    """Candidate pool size: ``max(200, 4 * n_items)``."""
    return max(MIN_POOL, 4 * n_items)


def _check_items(n_items: int) -> None:
    if n_items < 1:
        raise ValueError(f"n_items must be at least 1, got {n_items}")


def _list_column(recipes: DataFrame) -> Column:
    name = find_list_column(recipes.columns)
    if name is None:
        raise ValueError("recipes have no ingredient list column")
    dtype = dict(recipes.dtypes)[name]
    if dtype.startswith("array"):
        return F.array_join(F.col(name), ", ")
    return F.col(name).cast("string")


def _is_array_list(recipes: DataFrame) -> bool:
    name = find_list_column(recipes.columns)
    return name is not None and dict(recipes.dtypes)[name].startswith("array")


def split_lists(recipes: DataFrame) -> DataFrame:
    """``(id, text, elements)``: each list text and its literal elements (null when not a literal).

    The input of :func:`baskets_of` and :func:`raw_frequency_of`. A native array
    column gives its own elements.
    """
    if _is_array_list(recipes):
        elements = F.col(find_list_column(recipes.columns)).cast("array<string>")
        return recipes.select("id", F.when(elements.isNotNull(), "").alias("text"), elements.alias("elements"))
    text = recipes.select("id", _list_column(recipes).alias("text"))
    return text.select("id", "text", literal_elements(F.col("text")).alias("elements"))


def baskets_of(split: DataFrame) -> DataFrame:
    """``(id, terms)`` of split lists, each as cleaned terms."""
    return split.select("id", terms_from_elements(F.col("text"), F.col("elements")).alias("terms"))


def parse_baskets(recipes: DataFrame) -> DataFrame:
    """``(id, terms)``: every recipe row's ingredient text as cleaned terms.

    One row per input row, repeats included; null lists give ``[]``.
    """
    return baskets_of(split_lists(recipes))


def raw_frequency_of(split: DataFrame) -> DataFrame:
    """``(raw, literal, n)``: occurrences of every raw entry of split lists.

    A list literal contributes its elements (``literal`` true); any other
    non-null text contributes itself, whole (``literal`` false). The count
    combines partially in each task, so common entries cost one row per task.
    """
    text, elements = F.col("text"), F.col("elements")
    entries = (F.when(text.isNull(), F.array().cast("array<struct<raw:string,literal:boolean>>"))
               .when(elements.isNotNull(), F.transform(elements, lambda e: F.struct(e.alias("raw"), F.lit(True).alias("literal"))))
               .otherwise(F.array(F.struct(text.alias("raw"), F.lit(False).alias("literal")))))
    return (explode_values(split, entries, "e").filter(F.col("e.raw").isNotNull())
            .groupBy(F.col("e.raw").alias("raw"), F.col("e.literal").alias("literal"))
            .agg(F.count(F.lit(1)).alias("n")))


def raw_frequency(recipes: DataFrame) -> DataFrame:
    """:func:`raw_frequency_of` the recipes' lists."""
    return raw_frequency_of(split_lists(recipes))


def term_frequency_from_raw(raw: DataFrame) -> DataFrame:
    """``(term, n)`` from raw entry counts: each distinct raw text is cleaned once.

    Equal to :func:`term_frequency` over the parsed baskets: literal elements
    keep cleaned forms longer than 2 characters, whole texts keep theirs.
    """
    cleaned = raw.select(clean_term(F.col("raw")).alias("term"), "literal", "n")
    kept = cleaned.filter(~F.col("literal") | (F.length("term") > 2))
    return kept.groupBy("term").agg(F.sum("n").cast("bigint").alias("n"))



def clean_terms(recipes: DataFrame) -> DataFrame:
    """``(raw, clean)`` for every distinct raw element of the list literals.

    Cleaning runs after the distinct, so each raw text is cleaned once however
    many recipes repeat it.
    """
    raw = explode_values(recipes, literal_elements(_list_column(recipes)), "raw").distinct()
    return raw.select("raw", clean_term(F.col("raw")).alias("clean"))


def distinct_terms(baskets: DataFrame) -> DataFrame:
    """Distinct terms of parsed baskets: ``(term)``."""
    return explode_values(baskets, F.col("terms"), "term").distinct()


def normalize_terms(baskets: DataFrame) -> DataFrame:
    """``(term, head)``: the singular head word of every distinct term."""
    return distinct_terms(baskets).select("term", head_word(F.col("term")).alias("head"))


def term_frequency(baskets: DataFrame) -> DataFrame:
    """``(term, n)``: occurrences of each term over all baskets, repeats counted."""
    return explode_values(baskets, F.col("terms"), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def candidate_pool(freq: DataFrame, n_items: int = DEFAULT_ITEMS) -> DataFrame:
    """``(rank, term, n)``: the ``pool_size(n_items)`` most frequent terms.

    Ordered by count descending, then term; a top-k, so only that many rows
    leave each task.
    """
    _check_items(n_items)
    order = [F.desc("n"), F.asc("term")]
    top = freq.orderBy(*order).limit(pool_size(n_items))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "n")


def _pool_heads(pool: DataFrame) -> DataFrame:
    return (pool.select("term", "n", head_word(F.col("term")).alias("head"))
            .filter(F.length("head") >= 2))


def _members(term: Column) -> Column:
    """Group members ordered by length, then text."""
    return F.transform(F.sort_array(F.collect_list(F.struct(F.length(term).alias("l"), term.alias("t")))),
                       lambda s: s["t"])


def variant_groups(pool: DataFrame) -> DataFrame:
    """``(head, members, size)``: pool terms sharing a head word of 2+ characters."""
    return (_pool_heads(pool).groupBy("head")
            .agg(_members(F.col("term")).alias("members"), F.count(F.lit(1)).cast("int").alias("size")))


def vocabulary(pool: DataFrame) -> DataFrame:
    """``(term, head, representative, n, group_total)`` for every grouped pool term.

    The representative is the member with the largest count, then the
    shortest, then the smallest text; ``group_total`` sums the group's counts.
    """
    heads = _pool_heads(pool)
    g = Window.partitionBy("head")
    rep = F.min_by(F.col("term"), F.struct(-F.col("n"), F.length("term"), F.col("term"))).over(g)
    return heads.select("term", "head", rep.alias("representative"), "n",
                        F.sum("n").over(g).cast("bigint").alias("group_total"))


def top_items(vocab: DataFrame, n_items: int = DEFAULT_ITEMS) -> DataFrame:
    """``(item_index, item, group_total)``: the ``n_items`` largest groups.

    Ordered by group total descending, then representative; ``item_index``
    counts from 0 in that order and is the item's position in every vector.
    """
    _check_items(n_items)
    order = [F.desc("group_total"), F.asc("item")]
    groups = vocab.select(F.col("representative").alias("item"), "group_total").distinct()
    top = groups.orderBy(*order).limit(n_items)
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("item_index"),
                      "item", "group_total")


def vocabulary_report(vocab: DataFrame) -> DataFrame:
    """Multi-member groups with their members, plus mapping and representative counts."""
    mappings = vocab.select(F.count(F.lit(1))).scalar()
    reps = vocab.select(F.count_distinct("representative")).scalar()
    groups = vocab.groupBy("representative").agg(
        _members(F.col("term")).alias("members"), F.count(F.lit(1)).cast("int").alias("size"))
    return groups.filter(F.col("size") >= 2).select(
        "representative", "members", "size", mappings.alias("mappings"), reps.alias("representatives"))


def search_vocabulary(vocab: DataFrame, needles: DataFrame, needle_column: str = "term") -> DataFrame:
    """Vocabulary rows whose term or representative contains each needle, any case.

    The vocabulary is bounded by the pool size, so it is handed to every
    needle row as one small array (a scalar subquery) and filtered there; no
    join of the two tables is needed.
    """
    entries = vocab.select(F.sort_array(F.collect_list(F.struct("term", "representative"))).alias("v")).scalar()
    lowered = F.lower(F.col("needle"))
    hits = F.filter("_entries", lambda e: F.contains(F.lower(e["term"]), lowered)
                    | F.contains(F.lower(e["representative"]), lowered))
    return (with_scalars(needles.select(F.col(needle_column).alias("needle")), _entries=entries)
            .select("needle", F.explode(hits).alias("e"))
            .select("needle", F.col("e.term").alias("term"), F.col("e.representative").alias("representative"),
                    (F.col("e.term") == F.col("e.representative")).alias("is_representative")))


def item_lookup(vocab: DataFrame, top: DataFrame) -> Column:
    """Scalar map ``term -> representative`` restricted to the top items.

    Its size is bounded by the pool, so it is evaluated once and shipped with
    the plan. Spark looks keys up in order, so the most frequent terms come
    first and the common lookups end early.
    """
    mapped = vocab.join(F.broadcast(top.select(F.col("item").alias("representative"))), "representative", "left_semi")
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("o"), F.col("term"), F.col("representative"))))
    return mapped.select(F.map_from_entries(F.transform(ordered, lambda e: F.struct(e["term"], e["representative"])))).scalar()


def canonical_baskets(baskets: DataFrame, vocab: DataFrame, top: DataFrame) -> DataFrame:
    """``(id, items)``: each basket's terms replaced by their top-item representative.

    Terms outside the vocabulary or outside the top items are dropped; order
    and repeats are kept. A map lookup per element, so the baskets are never
    exploded or shuffled.
    """
    items = F.filter(F.transform("terms", lambda t: F.try_element_at(F.col("_lookup"), t)), lambda x: x.isNotNull())
    return with_scalars(baskets, _lookup=item_lookup(vocab, top)).select("id", items.alias("items"))


def distinct_basket_items(canonical: DataFrame) -> DataFrame:
    """``(id, items)``: each basket's distinct items sorted by code point."""
    return canonical.select("id", F.array_sort(F.array_distinct("items")).alias("items"))


def raw_tokens(recipes: DataFrame) -> DataFrame:
    """``(tokens)`` per non-null ingredient text by the simple comma-or-pipe split."""
    return (recipes.filter(F.col("ingredients").isNotNull())
            .select(split_tokens(F.col("ingredients").cast("string")).alias("tokens")))


def term_diversity(recipes: DataFrame) -> DataFrame:
    """One row: ``distinct_terms``, the exact number of distinct raw tokens."""
    toks = explode_values(raw_tokens(recipes), F.col("tokens"), "t")
    return toks.agg(F.count_distinct("t").alias("distinct_terms"))


def approx_term_diversity(recipes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: ``distinct_terms_approx`` from a HyperLogLog++ sketch.

    Memory per task is fixed by ``rsd`` (relative standard deviation), not
    by the data; the default keeps the error well inside 5%.
    """
    toks = explode_values(raw_tokens(recipes), F.col("tokens"), "t")
    return toks.agg(F.approx_count_distinct("t", rsd).alias("distinct_terms_approx"))


def avg_basket_size(recipes: DataFrame) -> DataFrame:
    """One row: ``avg_items``, mean raw tokens per recipe with a list."""
    return raw_tokens(recipes).agg(F.avg(F.size("tokens")).alias("avg_items"))
