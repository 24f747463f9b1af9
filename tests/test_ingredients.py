"""Vocabulary and co-occurrence on baskets built in the test, and against a
brute-force count on the odd tables."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from larder.operators import cooccurrence as co
from larder.operators import ingredients as ing
from tests.conftest import data_dir

THREE = [(1, "['salt', 'pepper', 'eggs']"), (2, "['salt', 'sugar', 'flour']"), (3, "['pepper', 'sugar', 'eggs']")]


def _chain(recipes, n_items=50):
    baskets = ing.parse_baskets(recipes)
    vocab = ing.vocabulary(ing.candidate_pool(ing.term_frequency(baskets), n_items))
    top = ing.top_items(vocab, n_items)
    items = ing.distinct_basket_items(ing.canonical_baskets(baskets, vocab, top))
    return baskets, vocab, top, items


def test_three_baskets(spark):
    recipes = spark.createDataFrame(THREE, "id bigint, ingredients string")
    baskets, vocab, top, items = _chain(recipes)
    freq = {r["term"]: r["n"] for r in ing.term_frequency(baskets).collect()}
    assert freq == {"eggs": 2, "pepper": 2, "salt": 2, "sugar": 2, "flour": 1}
    pairs = {(r["item_a"], r["item_b"]): r["n"] for r in co.cooccurrence_pairs(items, top).collect()}
    assert pairs[("eggs", "pepper")] == 2
    assert ("eggs", "flour") not in pairs and ("flour", "pepper") not in pairs
    assert sorted(pairs.values()) == [1] * 7 + [2]
    stats = co.matrix_stats(top, co.cooccurrence_pairs(items, top)).first()
    assert (stats["items"], stats["total"], stats["nonzero_pairs"]) == (5, 9, 8)
    assert stats["sparsity"] == pytest.approx(20.0)
    strength = {(r["item_a"], r["item_b"]): r for r in co.pair_strength(co.cooccurrence_pairs(items, top)).collect()}
    assert strength[("eggs", "pepper")]["tier"] == "very frequent"
    assert strength[("eggs", "salt")]["tier"] == "common"
    assert strength[("eggs", "salt")]["ratio_to_mean"] == pytest.approx(1 / 1.125)


def test_nulls_plain_text_and_groups(spark):
    rows = [(1, "['salt', 'pepper']"), (2, "['sugar', 'flour']"), (3, None), (4, "['butter', 'eggs']"),
            (5, "salt pepper"), (6, "['large eggs', 'egg', '2 large eggs']")]
    recipes = spark.createDataFrame(rows, "id bigint, ingredients string")
    baskets, vocab, top, items = _chain(recipes)
    parsed = {r["id"]: r["terms"] for r in baskets.collect()}
    assert parsed[3] == [] and parsed[5] == ["salt pepper"]
    assert parsed[6] == ["eggs", "egg", "arge eggs"]
    mapping = {r["term"]: r["representative"] for r in vocab.collect()}
    assert mapping["egg"] == mapping["eggs"] == "eggs"
    groups = {r["head"]: r["members"] for r in ing.variant_groups(
        ing.candidate_pool(ing.term_frequency(baskets))).collect()}
    assert groups["egg"] == ["egg", "eggs"]


def test_pairs_match_brute_force_on_odd_tables(spark):
    recipes = spark.read.parquet(str(data_dir() / "odd" / "recipes.parquet"))
    _, _, top, items = _chain(recipes)
    baskets = [r["items"] for r in items.collect()]
    expected = Counter()
    for b in baskets:
        assert b == sorted(set(b))
        expected.update(itertools.combinations(b, 2))
    got = {(r["item_a"], r["item_b"]): r["n"] for r in co.cooccurrence_pairs(items, top).collect()}
    assert got == dict(expected)
    basket_count = Counter(x for b in baskets for x in b)
    assert all(n <= min(basket_count[a], basket_count[b]) for (a, b), n in got.items())
    matrix = {r["item_index"]: r["counts"] for r in co.cooccurrence_matrix(items, top).collect()}
    assert all(matrix[i][j] == matrix[j][i] for i in matrix for j in matrix)
    assert all(matrix[i][i] == 0 for i in matrix)


def test_top_items_limits(spark):
    with pytest.raises(ValueError):
        ing.pool_size(0) and ing.candidate_pool(None, 0)
    assert ing.pool_size(50) == 200 and ing.pool_size(100) == 400


def test_requested_pairs_include_zero_pairs(spark):
    recipes = spark.createDataFrame(THREE, "id bigint, ingredients string")
    _, _, top, items = _chain(recipes)
    pairs = co.cooccurrence_pairs(items, top)
    asked = spark.createDataFrame([("pepper", "eggs"), ("flour", "eggs"), ("salt", "sugar")], "item_a string, item_b string")
    got = {(r["item_a"], r["item_b"]): (r["n"], r["tier"]) for r in co.requested_pair_strength(pairs, asked).collect()}
    assert got == {("eggs", "pepper"): (2, "very frequent"), ("eggs", "flour"): (0, "none"), ("salt", "sugar"): (1, "common")}
    none = spark.createDataFrame([], "item_a string, item_b string, n bigint")
    empty = co.requested_pair_strength(none, asked).collect()
    assert {r["tier"] for r in empty} == {None} and {r["n"] for r in empty} == {0}


def test_counts_from_raw_entries_equal_counts_from_baskets(spark):
    recipes = spark.read.parquet(str(data_dir() / "odd" / "recipes.parquet"))
    direct = {r["term"]: r["n"] for r in ing.term_frequency(ing.parse_baskets(recipes)).collect()}
    from_raw = {r["term"]: r["n"] for r in ing.term_frequency_from_raw(ing.raw_frequency(recipes)).collect()}
    assert direct == from_raw
