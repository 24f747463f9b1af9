"""Correlations against plain pandas ones."""

from __future__ import annotations

import math
import random

from larder.operators.correlation import correlations
from larder.plans import popularity
from tests.conftest import data_dir


def check(got, frame, columns):
    got = {(r["x"], r["y"]): r for r in got.collect()}
    assert list(got) != [] and len(got) == len(columns) * (len(columns) - 1) // 2
    for (x, y), r in got.items():
        both = frame[[x, y]].astype(float).dropna()
        assert columns.index(x) < columns.index(y)
        assert r["recipes"] == len(both)
        varies = len(both) > 1 and both[x].nunique() > 1 and both[y].nunique() > 1
        ranks = both.rank()
        for name, values in (("pearson", both), ("spearman", ranks)):
            if varies:
                assert math.isclose(r[name], values[x].corr(values[y]), abs_tol=1e-9), (x, y, name)
            else:
                assert r[name] is None


def test_ties_nulls_and_constant_columns(spark):
    rng = random.Random(2)
    rows = [(i % 7, None if i % 5 == 0 else rng.choice([1.5, 2.5, 1e6]), rng.random(), 3, None, i if i == 4 else None)
            for i in range(400)]
    df = spark.createDataFrame(rows, "a int, b double, c double, same int, none double, once int")
    check(correlations(df, df.columns), df.toPandas(), df.columns)


def test_recipe_features(spark):
    folder = str(data_dir() / "odd")
    table = popularity.viral_recipes_after_outliers(spark, folder).toPandas()
    check(popularity.feature_correlations(spark, folder), table, popularity.CORRELATED)
