"""Readers and written tables: suffixes, reloads, and quoted CSV."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from larder.sources.csv_io import read_quoted_csv, write_quoted_csv
from larder.sources.tables import RECIPE_UPLOAD_SCHEMA, read_table
from larder.sources import written
from larder.sources.written import write_table
from tests.conftest import rows


def test_read_table_by_suffix(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a", 5)], "`Recipe ID` bigint, `Recipe Name` string, `Minutes ` bigint")
    for suffix in (".parquet", ".pq"):
        path = os.path.join(scratch_dir, "t" + suffix)
        df.write.parquet(path)
        got = read_table(spark, path)
        assert got.columns == ["recipe_id", "recipe_name", "minutes"]
        assert [tuple(r) for r in got.collect()] == [(1, "a", 5)]
    with pytest.raises(FileNotFoundError):
        read_table(spark, os.path.join(scratch_dir, "missing.parquet"))
    with pytest.raises(ValueError):
        read_table(spark, os.path.join(scratch_dir, "t.json"))


def test_reload_sees_new_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "grow.parquet")
    spark.range(3).write.parquet(path)
    assert read_table(spark, path).count() == 3
    spark.range(4).write.mode("append").parquet(path)
    assert read_table(spark, path).count() == 7


def test_quoted_csv_round_trip(spark, scratch_dir):
    # Upload rows made up for the test: quotes, commas, newlines, accents and missing tokens.
    data = [(1, "  7 ", 'Crème "brûlée", fast', "NA", "3", "n/a", "['salt', \"baker's yeast\"]\nline two", "", dt.datetime(2019, 1, 2, 3, 4, 5)),
            (2, "id-8", "plain", "12", " None ", "4", "salt, pepper", "2019-01-01", dt.datetime(2019, 5, 6, 7, 8, 9))]
    df = spark.createDataFrame(data, RECIPE_UPLOAD_SCHEMA)
    path = os.path.join(scratch_dir, "export")
    write_quoted_csv(df, path)
    back = read_quoted_csv(spark, path, schema=RECIPE_UPLOAD_SCHEMA)
    missing = {"", "NA", "N/A", "n/a", "null", "None", "NaN", "nan"}
    expected = [tuple(None if isinstance(v, str) and v.strip() in missing else v for v in r) for r in data]
    assert rows(back.collect()) == rows(expected)
    header_only = os.path.join(scratch_dir, "header.csv")
    with open(header_only, "w", encoding="utf-8") as f:
        f.write(",".join(RECIPE_UPLOAD_SCHEMA.fieldNames()) + "\n")
    empty = read_quoted_csv(spark, header_only, schema=RECIPE_UPLOAD_SCHEMA)
    assert empty.count() == 0 and empty.columns == RECIPE_UPLOAD_SCHEMA.fieldNames()


def test_written_table_follows_its_input(spark, scratch_dir):
    source, table = os.path.join(scratch_dir, "new reviews", "src.parquet"), os.path.join(scratch_dir, "table")
    spark.range(5).write.parquet(source)
    query = lambda: spark.read.parquet(source).groupBy((F.col("id") % 2).alias("k")).count()
    assert rows(write_table(query(), table).collect()) == [(0, 3), (1, 2)]
    spark.range(5, 8).write.mode("append").parquet(source)
    assert rows(write_table(query(), table).collect()) == [(0, 4), (1, 4)]
    assert spark.read.parquet(table).count() == 2
    with pytest.raises(ValueError):
        write_table(query(), "")


def test_a_later_application_replaces_the_rows(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    write_table(spark.range(5), table)
    written._written.clear()  # as in a new application
    assert rows(write_table(spark.range(7, 9), table).collect()) == [(7,), (8,)]
    assert rows(spark.read.parquet(table).collect()) == [(7,), (8,)]
    assert rows(write_table(spark.range(1), table).collect()) == [(0,)]


def test_a_table_of_another_run_is_never_replaced(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    spark.range(3).write.parquet(table)
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        write_table(spark.range(5), table)
    assert spark.read.parquet(table).count() == 3


def test_missing_tokens_never_turn_numbers_into_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "mixed.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('Recipe ID,Minutes ,Name\n1,30,"a, b"\n2,NA,"line\nbreak"\n3,12.5,N/A\n4,,"say ""hi"""\n')
    df = read_table(spark, path)
    assert dict(df.dtypes) == {"recipe_id": "bigint", "minutes": "double", "name": "string"}
    assert sorted(map(tuple, df.collect())) == [(1, 30.0, "a, b"), (2, None, "line\nbreak"), (3, 12.5, None),
                                                (4, None, 'say "hi"')]


def test_written_tables_outlive_the_session_folder(spark):
    from larder.session import work_path
    first = work_path(spark, "some_job")
    assert first == work_path(spark, "some_job")
    assert first.startswith(spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/"))
