"""Physical plans: pruned scans, no Python evaluation, bounded windows."""

from __future__ import annotations

import re

import pytest

from larder.operators import prepare as prep
from larder.plans import ingredients, popularity, temporal
from larder.plans.common import interactions, recipes
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", text)


@pytest.fixture(scope="module")
def folder():
    return str(data_dir() / "sf0.001")


def test_review_groups_read_two_columns(spark, folder):
    groups = prep.joined_groups(interactions(spark, folder), recipes(spark, folder))
    schemas = read_schemas(plan_text(groups))
    assert "struct<recipe_id:bigint,rating:bigint>" in schemas
    fields = {f for s in schemas for f in re.findall(r"([a-z_]+):", s)}
    assert not fields & {"review", "description", "steps", "tags", "nutrition", "user_id", "date"}


@pytest.mark.parametrize("job", [
    popularity.viral_recipes_after_outliers, popularity.enrich_interactions, popularity.recipe_popularity_report,
    temporal.sample_trajectory, temporal.hot_recipe_trajectory, ingredients.cooccurrence_pairs,
    ingredients.term_frequency, ingredients.profile_neighbours,
])
def test_no_python_evaluation(spark, folder, job):
    text = plan_text(job(spark, folder))
    assert not any(node in text for node in PYTHON_NODES)


def test_trajectory_windows_are_partitioned(spark, folder):
    text = plan_text(temporal.cumulative_trajectory(spark, folder))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all(re.search(r"\], \[recipe_id#\d+L?\](, \[|$)", line) for line in windows)


@pytest.mark.parametrize("job", [temporal.cumulative_trajectory, temporal.sample_trajectory])
def test_trajectories_read_the_reviews_once_without_a_join(spark, folder, job):
    text = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in text
    assert text.count("Relation [") == 1
