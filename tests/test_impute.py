"""Filled features against a search through all recipes."""

from __future__ import annotations

import random
from statistics import median

from larder.operators.impute import impute_features
from larder.plans import profiling
from larder.plans.popularity import conform_schema
from tests.conftest import data_dir

SCHEMA = "recipe_id long, minutes double, n_steps double, n_ingredients double"


def brute_force(rows):
    """Expected result of every row, by comparing it with all others."""
    filled = {}
    for key, *values in rows:
        out = list(values)
        for f in range(3):
            if values[f] is not None:
                continue
            donors = []
            for _, *other in rows:
                shared = [g for g in range(3) if g != f and values[g] is not None and other[g] is not None]
                if other[f] is not None and shared:
                    donors.append((sum((values[g] - other[g]) ** 2 for g in shared) / len(shared), other[f]))
            donors.sort()
            limit = donors[min(5, len(donors)) - 1][0] if donors else None
            given = [other[f] for _, *other in rows if other[f] is not None]
            near = [value for far, value in donors if far <= limit] or given
            out[f] = median(near) if near else None
        filled[key] = (*out, sum(v is None and o is not None for v, o in zip(values, out, strict=True)))
    return filled


def check(spark, rows):
    got = impute_features(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_ties_far_donors_and_missing_coordinates(spark):
    rng = random.Random(4)
    maybe = lambda value: None if rng.random() < 0.2 else float(value)
    rows = [(i, maybe(rng.choice([5, 10, 30, 45, 1000, 250_000])), maybe(rng.randrange(1, 9)), maybe(rng.randrange(2, 12)))
            for i in range(250)]
    check(spark, [*rows, (900, None, None, None), (901, 3e6, None, 4.0), (902, None, 700.0, None), (903, 0.0, None, None)])


def test_fewer_donors_than_five_and_none(spark):
    check(spark, [(1, 10.0, 2.0, None), (2, 20.0, None, None), (3, None, 3.0, None), (4, None, None, None)])


def test_recipes_of_the_catalogue(spark):
    folder = str(data_dir() / "odd")
    rows = [tuple(r) for r in conform_schema(spark, folder).select("recipe_id", "minutes", "n_steps", "n_ingredients")
            .dropDuplicates(["recipe_id"]).collect()]
    missing = [r for r in rows if None in r]
    got = {r[0]: tuple(r)[1:] for r in profiling.impute_recipe_features(spark, folder).collect()}
    assert missing and len(got) == len(rows)
    want = brute_force(rows) if len(rows) < 4000 else {}
    assert {key: got[key] for key in want} == want
