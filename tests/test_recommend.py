"""Recommendations: what was learned, and who gets what."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.operators import recommend as rec
from larder.operators.recommend import fit_ratings, model_error, numbered, rated_pairs, recommend
from larder.plans.recommend import recommend_recipes
from tests.conftest import data_dir

REVIEWS, RECIPES = "user_id long, recipe_id long, rating long", "id long, name string"


def taste(spark):
    """Even users like even recipes, odd ones the others; user 0 has reviewed nearly all. Invented for the test."""
    rows = [(u, r, 5 if u % 2 == r % 2 else 1) for u in range(40) for r in range(60) if u == 0 and r < 57 or (u * 7 + r) % 3 == 0]
    odd = [(1, 2, 0), (3, None, 5), (None, 3, 5), (99, 3, 0), (5, 777, 5), rows[3], rows[3]]
    return (spark.createDataFrame(rows + odd, REVIEWS),
            spark.createDataFrame([(r, f"r{r}") for r in [*range(61), 4]], RECIPES))


def test_users_get_what_they_like_and_never_what_they_reviewed(spark):
    reviews, recipes = taste(spark)
    pairs = rated_pairs(reviews, recipes)
    fitted = fit_ratings(pairs)
    error = model_error(fitted).first()
    assert error["model_error"] < 0.5 * error["mean_error"]
    got = defaultdict(list)
    for r in recommend(fitted, pairs).orderBy("user_id", "rank").collect():
        got[r["user_id"]].append((r["rank"], r["recipe_id"], r["predicted_rating"]))
    reviewed = defaultdict(set)
    for r in reviews.collect():
        reviewed[r["user_id"]].add(r["recipe_id"])
    assert set(got) == set(range(40))
    for user, best in got.items():
        assert [rank for rank, *_ in best] == list(range(1, 3 if user == 0 else 11))
        assert not {item for _, item, _ in best} & reviewed[user]
        assert [value for *_, value in best] == sorted((value for *_, value in best), reverse=True)
        assert user == 0 or all(item % 2 == user % 2 for _, item, _ in best)


def test_bands_hold_what_all_recipes_would_give(spark, monkeypatch):
    for name, value in {"LEADERS": 12, "BAND_ITEMS": 9, "GROUP_USERS": 7}.items():
        monkeypatch.setattr(rec, name, value)
    pairs = rated_pairs(*taste(spark))
    fitted = fit_ratings(pairs)
    users = {r["user_id"]: r["features"] for r in fitted.model.userFactors.join(fitted.users, F.col("id") == F.col("number")).collect()}
    items = {r["recipe_id"]: r["features"] for r in fitted.model.itemFactors.join(fitted.items, F.col("id") == F.col("number")).collect()}
    reviewed, got = {(r["user_id"], r["recipe_id"]) for r in pairs.collect()}, defaultdict(list)
    for r in recommend(fitted, pairs, 5).orderBy("user_id", "rank").collect():
        got[r["user_id"]].append(r["predicted_rating"])
    assert set(got) == set(users)
    for user, factors in users.items():
        ratings = [fitted.mean + np.dot(factors, own) for item, own in items.items() if (user, item) not in reviewed]
        assert got[user] == pytest.approx(sorted(ratings, reverse=True)[:5], abs=1e-5)


def test_short_recipes_are_out_of_reach():
    leaders = np.array([[3, 0], [2, 0], [0, 3]], dtype=np.float32)
    users = pa.RecordBatch.from_pydict({
        "user": [0, 1, 2], "features": pa.array([[2, 0], [0, 0], [1, 0]], pa.list_(pa.float32())), "wanted": [9, 9, 9],
        "place": [2, 1, 4]})
    found = next(rec._floors(leaders, 3.0)(iter([users]))).to_pydict()
    assert found["floor"] == pytest.approx([4, 0, -np.inf], abs=1e-3)
    assert found["reach"] == pytest.approx([2, np.inf, -np.inf], abs=1e-3)


def test_equal_ratings_recommend_the_smallest_identifiers(spark):
    rows = [(u, r, 4) for u in range(3) for r in range(u, 30, 3)]
    pairs = rated_pairs(spark.createDataFrame(rows, REVIEWS), spark.createDataFrame([(r, "") for r in range(30)], RECIPES))
    got = recommend(fit_ratings(pairs), pairs, 4).where("user_id = 0").orderBy("rank").collect()
    assert [(r["recipe_id"], r["predicted_rating"]) for r in got] == [(1, 4), (2, 4), (4, 4), (5, 4)]


def test_no_ratings_give_no_recommendations(spark):
    reviews, recipes = taste(spark)
    pairs = rated_pairs(reviews.where("rating = 0"), recipes)
    assert recommend(fit_ratings(pairs), pairs).count() == 0
    assert model_error(fit_ratings(pairs)).first()["values"] == 0


def test_numbers_have_no_gaps(spark):
    got = numbered(spark.range(-500, 500).union(spark.range(5)), "id").collect()
    assert sorted(r["number"] for r in got) == list(range(1000))
    assert len({r["id"] for r in got}) == 1000


def test_whole_job(spark):
    got = recommend_recipes(spark, str(data_dir() / "odd")).collect()
    counts = Counter(r["user_id"] for r in got)
    assert set(counts.values()) == {10}
    assert len({(r["user_id"], r["recipe_id"]) for r in got}) == len(got)
