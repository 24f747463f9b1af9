"""Reviews during and before promotions: worked cases, and brute force on the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from larder.operators import promotions as promo
from larder.plans import temporal
from tests.conftest import data_dir

DAY = dt.date(2020, 3, 1)
PROMOTIONS = "promotion_id long, recipe_id long, starts_on date, ends_on date, place string"


def day(n):
    return DAY + dt.timedelta(n)


def test_periods_include_both_ends(spark):
    events = [(7, dt.datetime.combine(day(n), dt.time(23, 59)), rating)
              for n, rating in [(-3, 5.0), (-2, 4.0), (-1, 0.0), (0, 1.0), (0, 1.0), (1, 5.0), (2, 3.0)]]
    events = spark.createDataFrame(events, "recipe_id long, ts timestamp_ntz, rating double")
    rows = [(1, 7, day(0), day(1), " Home"), (2, 7, day(0), day(0), None), (3, 7, day(0), day(1), "copy"),
            (4, 8, day(0), day(1), "no reviews"), (5, 7, day(1), day(0), "ends first"), (6, None, day(0), day(1), ""),
            (7, 7, None, day(1), "")]
    usable, unusable = promo.split_promotions(spark.createDataFrame(rows, PROMOTIONS))
    assert {r["promotion_id"] for r in unusable.collect()} == {5, 6, 7}
    got = {r["promotion_id"]: tuple(r)[2:] for r in promo.promotion_effect(usable, events).collect()}
    assert got == {1: (" Home", 2, 2, 3, 2.0, pytest.approx(7 / 3)), 2: (None, 1, 1, 2, 0.0, 1.0),
                   3: ("copy", 2, 2, 3, 2.0, pytest.approx(7 / 3)), 4: ("no reviews", 2, 0, 0, None, None)}
    assert promo.promotion_effect(usable, events.limit(0)).where("reviews_before + reviews_during > 0").count() == 0


def test_job_matches_brute_force_on_odd_tables(spark):
    folder = str(data_dir() / "odd")
    reviews = {}
    for r in temporal.complete_events(spark, folder).collect():
        reviews.setdefault(r["recipe_id"], []).append((r["ts"].date(), r["rating"]))
    expected = {}
    for r in spark.read.parquet(f"{folder}/promotions.parquet").collect():
        if None in (r["recipe_id"], r["starts_on"], r["ends_on"]) or r["ends_on"] < r["starts_on"]:
            continue
        length = (r["ends_on"] - r["starts_on"]).days + 1
        of = reviews.get(r["recipe_id"], [])
        during = [rating for d, rating in of if r["starts_on"] <= d <= r["ends_on"]]
        before = [rating for d, rating in of if r["starts_on"] - dt.timedelta(length) <= d < r["starts_on"]]
        mean = lambda ratings: pytest.approx(sum(ratings) / len(ratings)) if ratings else None
        expected[r["promotion_id"]] = (r["recipe_id"], r["place"], length, len(before), len(during), mean(before), mean(during))
    got = temporal.promotion_effect(spark, folder).collect()
    assert {r["promotion_id"]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert any(r["reviews_during"] for r in got)
