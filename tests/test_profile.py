"""Null counts and required-column checks on small tables built in the test."""

from __future__ import annotations

from larder.operators import profile


def test_audit_counts_nulls_and_reports_absent_columns(spark):
    reviews = spark.createDataFrame([(1, None, "2020-01-01"), (None, 5, None), (3, 4, None)],
                                    "user_id bigint, rating bigint, Date string")
    recipes = spark.createDataFrame([(1, 10, 3, 4)], "id bigint, minutes bigint, n_steps bigint, n_ingredients bigint")
    got = {tuple(r) for r in profile.critical_null_audit(reviews, recipes).collect()}
    assert got == {
        ("interactions", "rating", 1, False, False), ("interactions", "recipe_id", 0, True, False),
        ("interactions", "user_id", 1, False, False), ("interactions", "Date", 2, False, False),
        ("recipes", "id", 0, False, False), ("recipes", "minutes", 0, False, False),
        ("recipes", "n_steps", 0, False, False), ("recipes", "n_ingredients", 0, False, False)}


def test_null_report_lists_only_columns_with_nulls(spark):
    table = spark.createDataFrame([(1, None), (2, None), (3, "x"), (None, "y")], "a bigint, b string")
    full = spark.createDataFrame([(1,)], "c bigint")
    got = sorted(map(tuple, profile.null_report({"t": table, "full": full, "empty": full.limit(0)}).collect()))
    assert got == [("t", "a", 1, 25.0), ("t", "b", 2, 50.0)]


def test_table_profile_counts_missing_cells(spark):
    tables = {"a": spark.createDataFrame([(1, None, [""]), (None, "", [])], "`x.y` int, t string, l array<string>"),
              "b": spark.createDataFrame([], "k long")}
    got = {r["table_name"]: tuple(r)[1:] for r in profile.table_profile(tables).collect()}
    assert got == {"a": (2, 3, 2, ["x.y:int", "t:string", "l:array<string>"]), "b": (0, 1, 0, ["k:bigint"])}
