"""Recipe histories: a worked case, and a replay of all uploads of the odd tables."""

from __future__ import annotations

import datetime as dt

from larder.operators import versions
from larder.plans import uploads
from larder.plans.common import recipes
from tests.conftest import data_dir

VALUES = ["name", "minutes", "n_steps", "n_ingredients", "ingredients", "submitted"]


def at(day, hour=0):
    return dt.datetime(2021, 5, day, hour)


def test_only_changes_make_versions(spark):
    states = [(1, dt.datetime(1, 1, 1), ("soup", 10)), (1, at(1, 8), ("soup", 10)), (1, at(1, 9), ("soup", None)),
              (1, at(1, 10), ("soup", None)), (1, at(3), ("soup", None)), (1, at(4), ("soup", 10)), (1, at(4, 5), ("Soup", 10)),
              (2, at(2), (None, None)), (2, at(5), (None, None))]
    states = spark.createDataFrame(states, "id long, since timestamp_ntz, state struct<name:string,minutes:long>")
    got = sorted((tuple(r) for r in versions.recipe_versions(states).collect()), key=lambda r: r[:2])
    assert got == [(1, 1, "soup", 10, None, at(1, 9)), (1, 2, "soup", None, at(1, 9), at(4)),
                   (1, 3, "soup", 10, at(4), at(4, 5)), (1, 4, "Soup", 10, at(4, 5), None),
                   (2, 1, None, None, at(2), None)]


def test_versions_replay_the_uploads_of_the_odd_tables(spark):
    folder = str(data_dir() / "odd")
    own = {r["id"]: tuple(r[c] for c in VALUES) for r in recipes(spark, folder).collect()}
    sent = {}
    for r in uploads.clean_recipe_uploads(spark, folder).orderBy("upload_id").collect():
        sent.setdefault(r["recipe_id"], {})[r["uploaded_at"]] = (
            r["recipe_name"], *[r[c] for c in VALUES[1:5]], r["submitted"] and r["submitted"].isoformat())
    expected = set()
    for i in own.keys() | sent.keys():
        kept = [(None, own[i])] if i in own else []
        for time, values in sorted(sent.get(i, {}).items()):
            state = tuple(b if a is None else a for a, b in zip(values, own.get(i, values), strict=True))
            if not kept or kept[-1][1] != state:
                kept.append((time, state))
        ends = [time for time, _ in kept[1:]] + [None]
        expected |= {(i, n, *state, time, end) for n, ((time, state), end) in enumerate(zip(kept, ends, strict=True), 1)}
    for _ in range(2):  # a rerun gives the same table
        got = [tuple(r) for r in uploads.recipe_versions(spark, folder).collect()]
        assert set(got) == expected and len(got) == len(expected)
    merged = uploads.upsert_recipe_uploads(spark, folder).select("id", *VALUES).collect()
    assert {tuple(r)[0:1] + tuple(r)[2:8] for r in got if r[-1] is None} == {tuple(r) for r in merged}
