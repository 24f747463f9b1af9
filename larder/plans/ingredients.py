"""Ingredient jobs: parsing, vocabulary, co-occurrence, clustering and maps.

:class:`BasketAnalysis` holds the chain for one recipe table. Every list is
split into its entries once, and the split lists are written. Their raw entries
are counted; each distinct raw text is then cleaned once, which gives the term
counts, the candidate pool, the vocabulary and the top items. The basket pass
cleans the split lists and maps them to the top items. No pass keeps the parsed
baskets in memory. The job functions below are thin views of it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import clustering as cl
from larder.operators import combinations as comb
from larder.operators import cooccurrence as co
from larder.operators import ingredients as ing
from larder.operators.prepare import derive_item_count as _derive_item_count
from larder.operators.uploads import clean_uploads, validated_uploads
from larder.plans.common import log, output_table, recipe_upload, recipes, search_terms
from larder.sources.written import write_once, write_table


class BasketAnalysis:
    """The ingredient chain over one recipe table, built lazily step by step.

    The vocabulary, the top items and the co-occurrence matrix are small
    tables that several steps read, so each is computed once per analysis. The
    recipes' ``id`` may have any type; it is only carried along.
    """

    def __init__(self, recipe_table: DataFrame, n_items: int = ing.DEFAULT_ITEMS):
        self.recipes = recipe_table
        self.n_items = n_items

    @cached_property
    def lists(self) -> DataFrame:
        """The split ingredient lists, written once: the counts and the baskets both start from them."""
        return write_once(ing.split_lists(self.recipes))

    @cached_property
    def raw(self) -> DataFrame:
        """Raw entry counts, written once: one row per distinct raw text."""
        return write_once(ing.raw_frequency_of(self.lists))

    @cached_property
    def baskets(self) -> DataFrame:
        return ing.baskets_of(self.lists)

    @cached_property
    def frequency(self) -> DataFrame:
        return ing.term_frequency_from_raw(self.raw)

    @cached_property
    def pool(self) -> DataFrame:
        return ing.candidate_pool(self.frequency, self.n_items)

    @cached_property
    def vocabulary(self) -> DataFrame:
        """At most the pool size, and read by every later step: written once."""
        return write_once(ing.vocabulary(self.pool))

    @cached_property
    def top(self) -> DataFrame:
        return write_once(ing.top_items(self.vocabulary, self.n_items))

    @cached_property
    def canonical(self) -> DataFrame:
        return ing.canonical_baskets(self.baskets, self.vocabulary, self.top)

    @cached_property
    def distinct_items(self) -> DataFrame:
        return ing.distinct_basket_items(self.canonical)

    @cached_property
    def matrix(self) -> DataFrame:
        """One row per top item: written once."""
        return write_once(co.cooccurrence_matrix(self.distinct_items, self.top))

    @cached_property
    def pairs(self) -> DataFrame:
        return co.pairs_from_matrix(self.matrix)


    def distinct_items_of(self, recipe_table: DataFrame) -> DataFrame:
        """``(id, items)`` of other recipes, in terms of this analysis's vocabulary and top items."""
        return ing.distinct_basket_items(ing.canonical_baskets(ing.parse_baskets(recipe_table), self.vocabulary, self.top))


def analysis(spark: SparkSession, folder: str, n_items: int = ing.DEFAULT_ITEMS) -> BasketAnalysis:
    return BasketAnalysis(recipes(spark, folder), n_items)


def parse_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return ing.parse_baskets(recipes(spark, folder))


def clean_terms(spark: SparkSession, folder: str) -> DataFrame:
    return ing.clean_terms(recipes(spark, folder))


def normalize_terms(spark: SparkSession, folder: str) -> DataFrame:
    return ing.normalize_terms(ing.parse_baskets(recipes(spark, folder)))


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return ing.term_frequency(ing.parse_baskets(recipes(spark, folder)))


def candidate_pool(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).pool


def variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    return ing.variant_groups(analysis(spark, folder).pool)


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).vocabulary


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).top


def vocabulary_report(spark: SparkSession, folder: str) -> DataFrame:
    return ing.vocabulary_report(analysis(spark, folder).vocabulary)


def search_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary mappings matching each analyst search text, any case."""
    return ing.search_vocabulary(analysis(spark, folder).vocabulary, search_terms(spark, folder))


def canonical_baskets(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).canonical


def distinct_basket_items(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).distinct_items


def cooccurrence_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).pairs


def cooccurrence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).matrix


def matrix_stats(spark: SparkSession, folder: str) -> DataFrame:
    a = analysis(spark, folder)
    return co.matrix_stats(a.top, a.pairs)


def pair_strength(spark: SparkSession, folder: str) -> DataFrame:
    return co.pair_strength(analysis(spark, folder).pairs)


def requested_pair_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Strength figures for every pair that an analyst asked for, pairs that never co-occur included.

    Requests that name one item twice, none, or an item outside the top items
    can't be answered; they are written to a table of their own.
    """
    a = analysis(spark, folder)
    requests = spark.read.schema("request_id bigint, item_a string, item_b string").parquet(
        f"{folder}/pair_requests.parquet")
    known = F.broadcast(a.top.select("item"))  # as many rows as there are top items
    for side in ("item_a", "item_b"):
        requests = requests.join(known.select(F.col("item").alias(side), F.lit(True).alias(f"{side}_known")), side, "left")
    answerable = F.coalesce(F.col("item_a_known") & F.col("item_b_known") & (F.col("item_a") != F.col("item_b")),
                            F.lit(False))
    rejected = output_table(spark, folder, "requested_pair_strength", "unanswerable")
    write_table(requests.where(~answerable).select("request_id", "item_a", "item_b"), rejected)
    log.info("requested_pair_strength: requests without an answer written to %s", rejected)
    requests = requests.where(answerable).select("request_id", "item_a", "item_b")
    figures = co.requested_pair_strength(a.pairs, requests).withColumnsRenamed({"item_a": "low", "item_b": "high"})
    return (requests.join(figures, (F.least("item_a", "item_b") == F.col("low"))
                          & (F.greatest("item_a", "item_b") == F.col("high")))
            .select("request_id", "item_a", "item_b", "n", "pct_of_max", "ratio_to_mean", "tier"))


def processing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row summarising the whole ingredient chain."""
    a = analysis(spark, folder)
    recipes_n = a.recipes.select(F.count(F.lit(1))).scalar()
    parsed = a.frequency.select(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar()
    mapped = a.vocabulary.select(F.count(F.lit(1))).scalar()
    reps = a.vocabulary.select(F.count_distinct("representative")).scalar()
    groups = a.vocabulary.groupBy("representative").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= 2)
    multi = groups.select(F.count(F.lit(1))).scalar()
    largest = groups.select(F.coalesce(F.max("size"), F.lit(0)).cast("int")).scalar()
    stats = co.matrix_stats(a.top, a.pairs)
    first = a.top.select(F.transform(F.slice(F.sort_array(F.collect_list(F.struct("item_index", "item"))), 1, 10),
                                     lambda s: s["item"])).scalar()
    return stats.select(
        recipes_n.alias("recipes"), parsed.alias("parsed_terms"),
        F.bround(F.try_divide(parsed, recipes_n), 2).alias("terms_per_recipe"),
        mapped.alias("mapped_terms"), reps.alias("representatives"),
        F.bround(F.lit(100.0) * (F.lit(1.0) - F.try_divide(reps, mapped)), 1).alias("reduction_pct"),
        multi.alias("multi_groups"), largest.alias("largest_group"),
        "items", "total", "nonzero_pairs", "sparsity", first.alias("first_items"))


def ingredient_cooccurrence(spark: SparkSession, folder: str, n_items: int = ing.DEFAULT_ITEMS) -> DataFrame:
    """The whole ingredient job: writes the vocabulary, top items and pair tables.

    Every list is parsed once; the vocabulary and top items (bounded by the
    pool size) are written first and read back, so the basket pass uses the
    written tables. Returns the pair table read back.
    """
    a = analysis(spark, folder, n_items)
    job = "ingredient_cooccurrence"
    a.vocabulary = write_table(a.vocabulary, output_table(spark, folder, job, "vocabulary"))
    a.top = write_table(a.top, output_table(spark, folder, job, "top_items"))
    return write_table(a.pairs, output_table(spark, folder, job, "pairs"))


def cluster_items(spark: SparkSession, folder: str, k: int = cl.DEFAULT_CLUSTERS) -> DataFrame:
    return cl.cluster_items(analysis(spark, folder).matrix, k)


def cluster_summary(spark: SparkSession, folder: str, k: int = cl.DEFAULT_CLUSTERS) -> DataFrame:
    return cl.cluster_summary(cluster_items(spark, folder, k), k)


def project_items_2d(spark: SparkSession, folder: str, k: int = cl.DEFAULT_CLUSTERS) -> DataFrame:
    matrix = analysis(spark, folder).matrix
    return cl.project_items_2d(matrix, cl.cluster_items(matrix, k))


def profile_neighbours(spark: SparkSession, folder: str, k: int = 30) -> DataFrame:
    return cl.profile_neighbours(analysis(spark, folder).matrix, k)


def ingredient_cluster_map(spark: SparkSession, folder: str, n_items: int = ing.DEFAULT_ITEMS,
                           k: int = cl.DEFAULT_CLUSTERS) -> DataFrame:
    """From raw recipes to the clustered, mapped top items; writes the item map."""
    a = analysis(spark, folder, n_items)
    job = "ingredient_cluster_map"
    labels = cl.cluster_items(a.matrix, k)
    mapped = cl.project_items_2d(a.matrix, labels).select("item_index", "item", "cluster", "x", "y")
    table = output_table(spark, folder, job, "item_map")
    log.info("ingredient_cluster_map: writes %s", table)
    return write_table(mapped, table)


def cluster_map_neighbours(spark: SparkSession, folder: str, k: int = cl.DEFAULT_CLUSTERS) -> DataFrame:
    """Each top item's cluster mates from the most to the least similar profile, to read the item map by."""
    matrix = analysis(spark, folder).matrix
    return cl.cluster_mates(matrix, cl.cluster_items(matrix, k))


def cluster_count_scan(spark: SparkSession, folder: str, largest: int = 20) -> DataFrame:
    """Clusterings of the top items into 2 to ``largest`` clusters with their silhouettes, to choose a count."""
    matrix = analysis(spark, folder).matrix
    return cl.silhouettes(matrix, write_once(cl.cluster_for_each_count(matrix, range(2, largest + 1))))


def suggest_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """For each valid upload, the top items that the catalogue most often combines with its own; written as a table."""
    a = analysis(spark, folder)
    uploads = clean_uploads(validated_uploads(recipe_upload(spark, folder)))
    baskets = a.distinct_items_of(uploads.select(F.struct("upload_id", "recipe_id").alias("id"), "ingredients"))
    suggestions = comb.suggest_items(baskets, a.matrix).select("id.upload_id", "id.recipe_id", "rank", "item", "score")
    return write_table(suggestions, output_table(spark, folder, "suggest_ingredients", "suggestions"))


def unusual_recipes(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each recipe's combination of top items is, and the pair in it that is rarest against chance."""
    a = analysis(spark, folder)
    a.distinct_items = write_once(a.distinct_items)  # read for the items, for the pairs and for the scores
    return comb.basket_lifts(a.distinct_items, write_once(comb.pair_lifts(a.distinct_items, a.matrix)))


def pair_nutrition(spark: SparkSession, folder: str) -> DataFrame:
    """Mean nutrients of the recipes that combine each pair of top items."""
    table = recipes(spark, folder)
    a = BasketAnalysis(table.select(comb.nutrition_values(F.col("nutrition")).alias("id"), "ingredients"))
    return comb.pair_nutrition(a.distinct_items.withColumnRenamed("id", "nutrition"))


def term_diversity(spark: SparkSession, folder: str) -> DataFrame:
    return ing.term_diversity(recipes(spark, folder))


def approx_term_diversity(spark: SparkSession, folder: str) -> DataFrame:
    return ing.approx_term_diversity(recipes(spark, folder))


def avg_basket_size(spark: SparkSession, folder: str) -> DataFrame:
    return ing.avg_basket_size(recipes(spark, folder))


def derive_item_count(spark: SparkSession, folder: str) -> DataFrame:
    return _derive_item_count(recipes(spark, folder))
