"""Sketch-based figures stay within their stated error of the exact ones."""

from __future__ import annotations

import math

import pytest

from larder.plans import ingredients, popularity
from larder.operators import categories as cat
from tests.conftest import data_dir


def _rank_bounds(values, q):
    n = len(values)
    lo = min(max(math.floor((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return values[lo - 1], values[hi - 1]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_thresholds_within_rank_error(spark, dataset):
    folder = str(data_dir() / dataset)
    agg = popularity.unfiltered_aggregate(spark, folder)
    counts = sorted(r[0] for r in agg.select("interaction_count").collect())
    t = popularity.approx_segment_thresholds(spark, folder).first()
    for q, v in zip((0.25, 0.75, 0.95), (t["low_max"], t["medium_max"], t["high_max"])):
        lo, hi = _rank_bounds(counts, q)
        assert lo <= v <= hi
    scores = sorted(r[0] for r in cat.add_efficiency(agg).select("efficiency_score").collect() if r[0] is not None)
    e = popularity.approx_efficiency_thresholds(spark, folder).first()
    for q, v in zip((0.25, 0.75), (e["p25"], e["p75"])):
        lo, hi = _rank_bounds(scores, q)
        assert lo <= v <= hi


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_terms_within_five_percent(spark, dataset):
    folder = str(data_dir() / dataset)
    exact = ingredients.term_diversity(spark, folder).first()[0]
    approx = ingredients.approx_term_diversity(spark, folder).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
