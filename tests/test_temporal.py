"""Trajectories and elapsed days on small reviews built in the test."""

from __future__ import annotations

import datetime as dt

from larder.operators import temporal as tm

START = dt.datetime(2020, 1, 1, 9, 0, 0)


def _events(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, recipe_id bigint, ts timestamp_ntz, rating double")


def test_weekly_sample_picks_middle_day(spark):
    days = [(0, 5.0), (2, 3.0), (2, 4.0), (6, 1.0), (7, 5.0), (13, 3.0), (30, 2.0)]
    ev = _events(spark, [(1, 7, START + dt.timedelta(days=d), r) for d, r in days])
    d = tm.daily_totals(ev)
    got = sorted((r["period"], r["days"], r["cumulative_interactions"], round(r["cumulative_avg_rating"], 6))
                 for r in tm.sample_trajectory(d, 7).collect())
    assert got == [(0, 2, 3, 4.0), (1, 7, 5, 3.6), (4, 30, 7, round(23 / 7, 6))]
    cum = sorted((r["days"], r["cumulative_interactions"]) for r in tm.cumulative_trajectory(d).collect())
    assert cum[-1] == (30, 7)
    every = sorted((r["days"], r["cumulative_interactions"]) for r in tm.sample_trajectory(d, 1).collect())
    assert every == [(0, 1), (2, 3), (2, 3), (6, 4), (7, 5), (13, 6), (30, 7)]
    life = tm.lifetime_stats(ev).first()
    assert (life["interactions"], life["lifetime_days"]) == (7, 30)


def test_whole_days_floor_elapsed_time(spark):
    ev = _events(spark, [(1, 1, dt.datetime(2020, 1, 1, 23, 0), 5.0), (1, 1, dt.datetime(2020, 1, 2, 1, 0), 4.0),
                         (1, 1, dt.datetime(2020, 1, 3, 22, 59), 3.0)])
    got = sorted(r["days"] for r in tm.days_since_start(ev, tm.first_reviews(ev)).collect())
    assert got == [0, 0, 1]


def test_complete_events_rules(spark):
    raw = spark.createDataFrame(
        [(1, 1, "2011-02-28", 5), (1, 1, "2011-02-30", 5), (1, 1, " 2012-01-05 10:11:12 ", 4), (1, 1, "31/12/2010", 3),
         (1, 1, "not a date", 3), (1, 1, "", 3), (1, 1, None, 2), (1, 1, "2013-03-03", None), (1, None, "2014-04-04", 1)],
        "user_id bigint, recipe_id bigint, date string, rating bigint")
    got = sorted((r["recipe_id"] or 0, str(r["ts"])) for r in tm.complete_events(raw).collect())
    assert got == [(0, "2014-04-04 00:00:00"), (1, "2011-02-28 00:00:00"), (1, "2012-01-05 10:11:12")]


def test_heavy_recipe_counts_days_from_its_first_review(spark):
    rows = [(1, 1, START + dt.timedelta(hours=5 * i), float(i % 5 + 1)) for i in range(300)]
    rows += [(2, 2, START + dt.timedelta(days=i), 4.0) for i in range(5)]
    ev = _events(spark, rows)
    got = sorted((r["recipe_id"], r["ts"], r["days"]) for r in tm.days_since_start(ev, tm.first_reviews(ev)).collect())
    assert got == sorted((recipe, ts, (ts - START).days) for _, recipe, ts, _ in rows)
