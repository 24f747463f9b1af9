"""The whole ingredient job and its summary on a few recipes with known answers, invented for the test."""

from __future__ import annotations

import pytest

from larder.plans import ingredients
from larder.sources.tables import RECIPES_SCHEMA

LISTS = ["['salt', 'large eggs', 'milk']", "['eggs', 'salt', 'salt']", "['2 cups milk', 'salt']", "butter, flour", "[]", None]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("recipes"))
    empty = dict.fromkeys(RECIPES_SCHEMA.fieldNames())
    spark.createDataFrame([tuple((empty | {"id": i, "ingredients": text}).values()) for i, text in enumerate(LISTS)],
                          RECIPES_SCHEMA).write.parquet(f"{path}/recipes.parquet")
    return path


def test_pairs_of_the_whole_job(spark, folder):
    want = {frozenset(("salt", "eggs")): 2, frozenset(("salt", "milk")): 2, frozenset(("eggs", "milk")): 1}
    for _ in range(2):  # a rerun replaces the tables
        got = ingredients.ingredient_cooccurrence(spark, folder).collect()
        assert {frozenset((r["item_a"], r["item_b"])): r["n"] for r in got} == want
        assert len(got) == 3


def test_processing_summary(spark, folder):
    got = ingredients.processing_summary(spark, folder).first().asDict()
    assert {k: got[k] for k in ("recipes", "parsed_terms", "terms_per_recipe", "nonzero_pairs", "total")} == {
        "recipes": 6, "parsed_terms": 9, "terms_per_recipe": 1.5, "nonzero_pairs": 3, "total": 5}
