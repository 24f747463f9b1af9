"""Suggestions, lifts and nutrition of item pairs, on baskets built in the test and against brute force."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from larder.operators import combinations as comb
from larder.operators import cooccurrence as co
from larder.plans import ingredients
from tests.conftest import data_dir

ITEMS = ["salt", "eggs", "milk", "rye"]
BASKETS = [(1, ["eggs", "milk", "salt"]), (2, ["eggs", "salt"]), (2, ["eggs", "salt"]), (3, ["milk"]), (4, [])]


@pytest.fixture(scope="module")
def baskets(spark):
    return spark.createDataFrame(BASKETS, "id bigint, items array<string>")


@pytest.fixture(scope="module")
def matrix(spark, baskets):
    top = spark.createDataFrame(list(enumerate(ITEMS)), "item_index int, item string")
    return co.cooccurrence_matrix(baskets, top)


def test_suggestions_rank_what_goes_with_the_basket(spark, matrix):
    uploads = spark.createDataFrame([(1, ["milk"]), (2, ["eggs", "milk"]), (3, []), (4, ["rye"]), (5, ITEMS)],
                                    "id bigint, items array<string>")
    got = [tuple(r) for r in comb.suggest_items(uploads, matrix).orderBy("id", "rank").collect()]
    # Salt and eggs tie beside milk; the smaller index comes first. Nothing was ever combined with rye.
    assert got == [(1, 1, "salt", 1), (1, 2, "eggs", 1), (2, 1, "salt", 4)]
    assert comb.suggest_items(uploads, matrix, n=1).where("id = 1").count() == 1


def test_lifts_count_copies_as_baskets_but_give_one_row(baskets, matrix):
    got = {r["id"]: r for r in comb.basket_lifts(baskets, comb.pair_lifts(baskets, matrix)).collect()}
    assert set(got) == {1, 2} and got[2]["pairs"] == 1
    assert got[2]["min_lift"] == pytest.approx(3 * 5 / (3 * 3))
    assert (got[1]["pairs"], got[1]["rarest_a"], got[1]["rarest_b"]) == (3, "eggs", "milk")
    assert got[1]["min_lift"] == pytest.approx(5 / 6)
    assert got[1]["mean_lift"] == pytest.approx((5 / 3 + 5 / 6 + 5 / 6) / 3)


READABLE = {"[1, 2, 3, 4, 5, 6, 7]": 1.0, "[ -1.5e2 ,2,3,4,5,6,7 ]": -150.0, "[.5,2.,3,4,5,6,+7]": 0.5}
UNREADABLE = ["[1, 2, 3, 4, 5, 6]", "[1, 2, 3, 4, 5, 6, 7, 8]", "[nan, 2, 3, 4, 5, 6, 7]", "[1, 2, 3, 4, 5, 6, inf]",
              "[1 2, 2, 3, 4, 5, 6, 7]", "1, 2, 3, 4, 5, 6, 7", "[1e999, 2, 3, 4, 5, 6, 7]", "[1d, 2, 3, 4, 5, 6, 7]",
              "[,2,3,4,5,6,7]", "", None]


def test_nutrition_texts(spark):
    texts = spark.createDataFrame([(t,) for t in [*READABLE, *UNREADABLE]], "t string")
    got = {r["t"]: r["v"] for r in texts.select("t", comb.nutrition_values(F.col("t")).alias("v")).collect()}
    assert {t: v[0] for t, v in got.items() if v is not None} == READABLE


def test_unreadable_nutrition_counts_as_a_basket_only(spark):
    rows = [(["a", "b"], [2.0] * 7), (["a", "b", "c"], None), (["a", "b"], [4.0] * 7), (["a"], [9.0] * 7)]
    got = {(r["item_a"], r["item_b"]): r for r in comb.pair_nutrition(
        spark.createDataFrame(rows, "items array<string>, nutrition array<double>")).collect()}
    assert {pair: (r["n"], r["known"], r["fat"]) for pair, r in got.items()} == {
        ("a", "b"): (3, 2, 3.0), ("a", "c"): (1, 0, None), ("b", "c"): (1, 0, None)}


def test_jobs_match_brute_force_on_odd_tables(spark):
    folder = str(data_dir() / "odd")
    held = [(r["id"], r["items"]) for r in ingredients.distinct_basket_items(spark, folder).collect()]
    single = Counter(i for _, items in held for i in items)
    both = Counter(pair for _, items in held for pair in itertools.combinations(items, 2))
    lift = {(a, b): n * len(held) / (single[a] * single[b]) for (a, b), n in both.items()}
    got = {r["id"]: r for r in ingredients.unusual_recipes(spark, folder).collect()}
    expected = {i: list(itertools.combinations(items, 2)) for i, items in held if len(items) > 1}
    assert set(got) == set(expected)
    for i, pairs in expected.items():
        rarest = min((lift[p], *p) for p in pairs)
        assert (got[i]["min_lift"], got[i]["rarest_a"], got[i]["rarest_b"]) == rarest
        assert math.isclose(got[i]["mean_lift"], sum(lift[p] for p in pairs) / len(pairs)) and got[i]["pairs"] == len(pairs)

    nutrition = ingredients.pair_nutrition(spark, folder).collect()
    assert {(r["item_a"], r["item_b"]): r["n"] for r in nutrition} == both
    assert all(0 < r["known"] <= r["n"] and r["calories"] is not None for r in nutrition)

    index = {r["item"]: r["item_index"] for r in ingredients.top_items(spark, folder).collect()}
    rows = defaultdict(list)
    for r in ingredients.suggest_ingredients(spark, folder).orderBy("upload_id", "rank").collect():
        rows[r["upload_id"]].append(r)
    assert rows
    for suggested in rows.values():
        assert [r["rank"] for r in suggested] == list(range(1, len(suggested) + 1)) and len(suggested) <= 5
        order = [(-r["score"], index[r["item"]]) for r in suggested]
        assert order == sorted(order) and order[-1][0] < 0


def test_pair_nutrition_builds_each_basket_once(spark):
    lists = spark.createDataFrame([("a,b,c", [1.0] * 7), ("a,b", None), ("c", [2.0] * 7), (None, [3.0] * 7), ("a,b", [4.0] * 7)],
                                  "list string, nutrition array<double>")
    pairs = comb.pair_nutrition(lists.select(F.split("list", ",").alias("items"), "nutrition"))
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("split(list") == 1
    got = {(r["item_a"], r["item_b"]): (r["n"], r["known"], r["calories"]) for r in pairs.collect()}
    assert got == {("a", "b"): (3, 2, 2.5), ("a", "c"): (1, 1, 1.0), ("b", "c"): (1, 1, 1.0)}
    empty = spark.createDataFrame([([], None), (None, [1.0] * 7)], "items array<string>, nutrition array<double>")
    assert comb.pair_nutrition(empty).count() == 0
