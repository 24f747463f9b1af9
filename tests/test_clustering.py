"""Clustering, 2-D map and neighbours on matrices built in the test."""

from __future__ import annotations

import numpy as np
import pytest

from larder.operators import clustering as cl


def _matrix(spark, rows):
    data = [(i, f"item{i:02d}", [int(x) for x in r]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "item_index int, item string, counts array<bigint>")


def _planted(seed=7):
    rng = np.random.default_rng(seed)
    centres = [np.full(12, 2.0), np.full(12, 40.0), np.r_[np.full(6, 80.0), np.zeros(6)]]
    return [np.round(c + rng.integers(0, 3, 12)) for c in centres for _ in range(4)]


def test_kmeans_is_a_fixed_point_numbered_by_first_item(spark):
    rows = _planted()
    labels = {r["item_index"]: r["cluster"] for r in cl.cluster_items(_matrix(spark, rows), k=3).collect()}
    assert labels[0] == 0 and len(set(labels.values())) == 3
    firsts = {}
    for i in sorted(labels):
        firsts.setdefault(labels[i], i)
    assert sorted(firsts, key=firsts.get) == [0, 1, 2]
    x = np.array(rows, dtype=float)
    means = {c: x[[i for i in labels if labels[i] == c]].mean(axis=0) for c in set(labels.values())}
    for i, c in labels.items():
        own = ((x[i] - means[c]) ** 2).sum()
        assert all(own <= ((x[i] - m) ** 2).sum() * (1 + 1e-9) for m in means.values())
    assert labels[0] == labels[1] == labels[2] == labels[3]


def test_k_must_fit_the_items(spark):
    m = _matrix(spark, _planted()[:3])
    with pytest.raises(ValueError):
        cl.cluster_items(m, k=1)
    with pytest.raises(ValueError):
        cl.cluster_items(m, k=4)


def test_summary_sizes(spark):
    labels = spark.createDataFrame([(0, "a", 0), (1, "b", 0), (2, "c", 1), (3, "d", 2)],
                                   "item_index int, item string, cluster int")
    got = {r["cluster"]: r for r in cl.cluster_summary(labels, k=5).collect()}
    assert got[0]["members"] == ["a", "b"] and got[0]["share_pct"] == 50.0
    assert {(r["largest"], r["smallest"], r["mean_size"]) for r in got.values()} == {(2, 1, 0.8)}


def test_projection_matches_numpy(spark):
    rows = _planted()
    m = _matrix(spark, rows)
    labels = cl.cluster_items(m, k=3)
    got = {r["item_index"]: (r["x"], r["y"]) for r in cl.project_items_2d(m, labels).collect()}
    x = np.array(rows, dtype=float)
    c = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(c, rowvar=False))
    order = np.argsort(vals)[::-1]
    for axis, j in enumerate(order[:2]):
        v = vecs[:, j]
        k = int(np.argmax(np.abs(v)))
        v = -v if v[k] < 0 else v
        expected = c @ v
        assert np.allclose([got[i][axis] for i in range(len(rows))], expected, atol=1e-6)


def test_neighbours_match_brute_force(spark):
    rows = _planted()
    got = {}
    for r in cl.profile_neighbours(_matrix(spark, rows), k=30).collect():
        got.setdefault(r["item"], []).append((r["rank"], r["neighbour"], r["distance"]))
    x = np.array(rows, dtype=float)
    for i in range(len(rows)):
        d = sorted((float(np.sqrt(((x[i] - x[j]) ** 2).sum())), j) for j in range(len(rows)) if j != i)
        mine = sorted(got[f"item{i:02d}"])
        assert len(mine) == len(rows) - 1
        assert [n for _, n, _ in mine] == [f"item{j:02d}" for _, j in d]
        assert np.allclose([dist for _, _, dist in mine], [dd for dd, _ in d])


def test_empty_clusters_are_filled(spark, monkeypatch):
    """A first run that ends with two clusters still leads to six, each item nearest its own mean."""
    first_run = cl.KMeans
    monkeypatch.setattr(cl, "KMeans", lambda k, **options: first_run(k=2, **options))
    rows = [[0] * 6] * 20 + [[50 * i] * 6 for i in range(1, 8)]
    labels = {r["item_index"]: r["cluster"] for r in cl.cluster_items(_matrix(spark, rows), k=6).collect()}
    assert set(labels.values()) == set(range(6))
    x = np.array(rows, dtype=float)
    means = np.array([x[[i for i in labels if labels[i] == c]].mean(axis=0) for c in range(6)])
    for i, c in labels.items():
        distances = ((x[i] - means) ** 2).sum(axis=1)
        assert distances[c] <= distances.min() * (1 + 1e-9)


def test_silhouettes_follow_from_the_labels(spark):
    rows = _planted()
    matrix = _matrix(spark, rows)
    got = cl.silhouettes(matrix, cl.cluster_for_each_count(matrix, range(2, 7))).collect()
    x = np.array(rows, dtype=float)
    means = {}
    for k in range(2, 7):
        of_k = {r["item_index"]: r for r in got if r["k"] == k}
        label = np.array([of_k[i]["cluster"] for i in range(len(x))])
        assert set(label) == set(range(k))
        values = []
        for i in range(len(x)):
            distance = np.linalg.norm(x - x[i], axis=1)
            mates = (label == label[i]).sum() - 1
            a = distance[label == label[i]].sum() / max(mates, 1)
            b = min(distance[label == c].mean() for c in set(label) - {label[i]})
            values.append((b - a) / max(a, b) if mates else 0.0)
            assert of_k[i]["silhouette"] == pytest.approx(values[-1])
        means[k] = np.mean(values)
        assert all(r["mean_silhouette"] == pytest.approx(means[k]) for r in of_k.values())
    assert {r["k"] for r in got if r["best"]} == {max(means, key=means.get)} == {3}


def test_cluster_mates_come_nearest_first(spark):
    matrix = _matrix(spark, [[0, 0], [3, 4], [0, 5], [0, 1], [90, 90]])
    labels = spark.createDataFrame([(0, 0), (1, 0), (2, 0), (3, 0), (4, 1)], "item_index int, cluster int")
    got = {r["item_index"]: (r["cluster"], r["mates"], r["distances"]) for r in cl.cluster_mates(matrix, labels).collect()}
    assert got[0] == (0, ["item03", "item01", "item02"], [1.0, 5.0, 5.0])
    assert got[4] == (1, [], [])
