"""Whole clustering jobs keep to their parameters."""

from __future__ import annotations

from larder.plans import ingredients
from tests.conftest import data_dir


def test_cluster_map_follows_the_cluster_count(spark):
    folder = str(data_dir() / "sf0.001")
    for k in (5, 8):
        rows = ingredients.ingredient_cluster_map(spark, folder, k=k).collect()
        assert len({r["cluster"] for r in rows}) == k
