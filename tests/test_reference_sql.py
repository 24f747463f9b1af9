"""Every query that has reference SQL returns exactly the rows of that SQL,
run by DuckDB over the same tables, on regular and on odd data (nulls,
repeated rows, repeated keys)."""

from __future__ import annotations

from pathlib import Path

import pytest

from larder.plans import ingredients, popularity, profiling, temporal, uploads
from tests.conftest import data_dir, duck, rows

SQL = Path(__file__).resolve().parent.parent / "larder" / "plans" / "sql"
MODULES = [popularity, temporal, ingredients, profiling, uploads]
NAMES = sorted(p.stem for p in SQL.glob("*.sql"))


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, dataset, name):
    folder = str(data_dir() / dataset)
    expected = rows(duck(folder).execute((SQL / f"{name}.sql").read_text()).fetchall())
    got = rows(job(name)(spark, folder).collect())
    assert got == expected
