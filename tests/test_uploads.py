"""Upload validation, quarantine and the merge into the recipe table."""

from __future__ import annotations

import datetime as dt

from larder.operators import uploads as up

SCHEMA = ("upload_id bigint, `Recipe ID` string, `Recipe Name` string, `Minutes ` string, `N Steps` string, "
          "`N Ingredients` string, Ingredients string, Submitted string, uploaded_at timestamp_ntz")
T0 = dt.datetime(2019, 1, 1, 12, 0)
# Upload rows made up for the test, with the sheet's untidy headers.
ROWS = [
    (1, " 10 ", " Soup ", "30", "4", "NA", "['salt']", "2019-02-03", T0),
    (2, "id-11", "x", "1", "1", "1", "[]", "unknown", T0),
    (3, "12", "y", "forty", "1", "1", "[]", "2019-02-30", T0),
    (4, "13", "z", "5", "1e3", "1", "[]", "", T0),
    (5, "14", "w", "5", "1", "-5", "[]", "None", T0),
    (6, "N/A", "v", "5", "1", "1", "[]", "", T0),
    (7, "10", "Soup v2", "", "6", "7", "null", "2019-03-01", T0 + dt.timedelta(days=1)),
    (8, "99", "New", "12", "2", "3", "['egg']", "2019-04-01", T0),
    (9, "99", "Newer", "13", "2", "3", "['egg']", "2019-04-02", T0),
]


def test_validation_and_quarantine(spark):
    v = up.validated_uploads(spark.createDataFrame(ROWS, SCHEMA))
    clean = {r["upload_id"]: r for r in up.clean_uploads(v).collect()}
    rejects = {r["upload_id"]: r["reason"] for r in up.upload_rejects(v).collect()}
    assert rejects == {2: "bad_recipe_id", 3: "bad_minutes", 4: "bad_n_steps", 5: "bad_n_ingredients",
                       6: "bad_recipe_id"}
    assert set(clean) | set(rejects) == {r[0] for r in ROWS} and not set(clean) & set(rejects)
    first = clean[1]
    assert (first["recipe_id"], first["recipe_name"], first["minutes"], first["n_ingredients"],
            first["submitted"]) == (10, "Soup", 30, None, dt.date(2019, 2, 3))
    assert clean[7]["minutes"] is None and clean[7]["ingredients"] is None


def test_upsert_updates_inserts_and_is_repeatable(spark):
    recipes = spark.createDataFrame(
        [(10, "Old soup", 20, 1, "2001-01-01", ["a"], "[1]", 3, "[]", "d", "['salt']", 1),
         (10, "Old soup", 20, 1, "2001-01-01", ["a"], "[1]", 3, "[]", "d", "['salt']", 1),
         (20, "Stew", 50, 2, "2002-02-02", [], "[2]", 5, "[]", None, None, None)],
        "id bigint, name string, minutes bigint, contributor_id bigint, submitted string, tags array<string>, "
        "nutrition string, n_steps bigint, steps string, description string, ingredients string, n_ingredients bigint")
    clean = up.clean_uploads(up.validated_uploads(spark.createDataFrame(ROWS, SCHEMA)))
    merged = up.upsert_recipes(recipes, clean)
    got = {r["id"]: r for r in merged.collect()}
    assert sorted(got) == [10, 20, 99]
    assert got[10]["source"] == "updated" and got[10]["name"] == "Soup v2" and got[10]["minutes"] == 20
    assert got[10]["n_steps"] == 6 and got[10]["submitted"] == "2019-03-01" and got[10]["contributor_id"] == 1
    assert got[20]["source"] == "unchanged" and got[20]["name"] == "Stew"
    assert got[99]["source"] == "inserted" and got[99]["name"] == "Newer" and got[99]["contributor_id"] is None
    again = up.upsert_recipes(recipes, clean)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, merged.collect()))
