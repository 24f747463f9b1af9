"""Clustering and mapping the top items by their co-occurrence profiles.

The inputs are the matrix rows of :func:`larder.operators.cooccurrence.cooccurrence_matrix`:
one vector per top item, as many entries as there are top items. The number
of items is a parameter of the analysis (50 by default, a few hundred at
most in practice), so every step here works on a table whose size is fixed
by that parameter, whatever the number of recipes.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.mllib.clustering import KMeans as StartedKMeans
from pyspark.mllib.clustering import KMeansModel as Centres
from pyspark.mllib.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.stats import with_scalars

DEFAULT_CLUSTERS = 5
DEFAULT_SEED = 42
MAX_ITER = 300


def _vectors(matrix: DataFrame) -> DataFrame:
    return matrix.select("item_index", "item",
                         array_to_vector(F.col("counts").cast("array<double>")).alias("features"))


def _squared_distance(a: Column, b: Column) -> Column:
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def number_by_first_item(labels: DataFrame, raw: str = "raw_cluster", *by: str) -> DataFrame:
    """Renumber clusters 0, 1, ... by their smallest ``item_index``, apart for each value of ``by``."""
    first = F.min("item_index").over(Window.partitionBy(*by, raw))
    ranked = labels.withColumn("_first", first)
    order = Window.partitionBy(*by).orderBy("_first")
    return ranked.withColumn("cluster", (F.dense_rank().over(order) - 1).cast("int")).drop("_first", raw)


def cluster_items(matrix: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = DEFAULT_SEED,
                  max_iter: int = MAX_ITER) -> DataFrame:
    """``(item_index, item, cluster)`` from Euclidean k-means on the raw rows.

    Lloyd iterations run to convergence (tolerance 0) from k-means|| seeds,
    so the labels are a fixed point: every item is nearest its own cluster's
    mean. There are ``k`` clusters, or as many as there are distinct vectors.
    Clusters are numbered by their smallest item index. Requires ``2 <= k <= items``.
    """
    vectors = _vectors(matrix).persist()
    try:
        items, distinct = _sizes(vectors)
        if not 2 <= k <= items:
            raise ValueError(f"k must be between 2 and the number of items ({items}), got {k}")
        labels = _raw_clusters(vectors, min(k, distinct), seed, max_iter)
        return number_by_first_item(labels).select("item_index", "item", "cluster")
    finally:
        vectors.unpersist()


def cluster_for_each_count(matrix: DataFrame, counts: range, seed: int = DEFAULT_SEED,
                           max_iter: int = MAX_ITER) -> DataFrame:
    """``(k, item_index, item, cluster)``: :func:`cluster_items` for every ``k`` of ``counts``.

    Counts above the number of distinct vectors are left out.
    """
    vectors = _vectors(matrix).persist()
    try:
        distinct = _sizes(vectors)[1]
        labels = vectors.select(F.lit(0).alias("k"), "item_index", "item", F.lit(0).alias("raw_cluster")).limit(0)
        for k in counts:
            if k <= distinct:
                labels = labels.union(_raw_clusters(vectors, k, seed, max_iter).select(
                    F.lit(k), "item_index", "item", "raw_cluster"))
        return number_by_first_item(labels, "raw_cluster", "k").select("k", "item_index", "item", "cluster")
    finally:
        vectors.unpersist()


def _sizes(vectors: DataFrame) -> tuple[int, int]:
    """Number of items and of distinct vectors."""
    return tuple(vectors.agg(F.count(F.lit(1)), F.count_distinct(vector_to_array("features"))).first())


def _raw_clusters(vectors: DataFrame, k: int, seed: int, max_iter: int) -> DataFrame:
    """``vectors`` with ``raw_cluster``, which takes ``k`` values.

    Where k-means leaves a cluster empty, the item farthest from its centre becomes the
    centre of a new one, and the iterations go on from there. Each such step lowers the
    sum of squared distances, so it ends.
    """
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0,
                   featuresCol="features", predictionCol="raw_cluster").fit(vectors)
    labels, centres = model.transform(vectors), [c.tolist() for c in model.clusterCenters()]
    while True:
        used = [r[0] for r in labels.select("raw_cluster").distinct().orderBy("raw_cluster").collect()]
        if len(used) >= k:
            return labels.select("item_index", "item", "raw_cluster")
        points = labels.withColumn("point", vector_to_array("features"))
        own = F.get(F.lit(centres), F.col("raw_cluster"))
        farthest = points.orderBy(_squared_distance(F.col("point"), own).desc(), "item_index").first()["point"]
        start = Centres([Vectors.dense(c) for c in [*(centres[i] for i in used), farthest]])
        rows = vectors.select(vector_to_array("features")).rdd.map(lambda r: Vectors.dense(r[0])).cache()
        centres = [c.tolist() for c in StartedKMeans.train(rows, len(start.centers), max_iter, epsilon=0.0,
                                                           initialModel=start).centers]
        rows.unpersist()
        labels = vectors.withColumn("raw_cluster", _nearest(vector_to_array("features"), centres))


def _nearest(point: Column, centres: list[list[float]]) -> Column:
    """Position of the centre nearest to ``point``, the first on a tie."""
    distances = F.array(*[_squared_distance(point, F.lit(c)) for c in centres])
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def silhouettes(matrix: DataFrame, labels: DataFrame) -> DataFrame:
    """``labels`` of several cluster counts ``k`` with ``silhouette``, ``mean_silhouette`` and ``best``.

    The distances of each two items are computed once and serve all counts. An item
    alone in its cluster has silhouette 0, as have items without any distance to
    others. ``best`` marks the ``k`` with the largest mean, the smallest on a tie.
    """
    point = F.col("counts").cast("array<double>")
    rows = matrix.select(F.collect_list(F.struct("item_index", point.alias("v")))).scalar()
    distance = F.transform("_rows", lambda r: F.struct(r["item_index"].alias("other"),
                                                       F.sqrt(_squared_distance(F.col("v"), r["v"])).alias("distance")))
    distances = with_scalars(matrix.select("item_index", point.alias("v")), _rows=rows).select("item_index", F.inline(distance))
    sums = (distances.join(labels.select("k", F.col("item_index").alias("other"), F.col("cluster").alias("of")), "other")
            .groupBy("k", "item_index", "of").agg(F.sum("distance").alias("total"), F.count("*").alias("members")))
    own = F.col("of") == F.col("cluster")
    per_item = (labels.join(sums, ["k", "item_index"]).groupBy("k", "item_index", "item", "cluster").agg(
        F.max(F.when(own, F.try_divide(F.col("total"), F.col("members") - 1))).alias("a"),
        F.min(F.when(~own, F.col("total") / F.col("members"))).alias("b")))
    score = F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))
    scored = per_item.select("k", "item_index", "item", "cluster", F.when(F.col("a").isNull(), 0.0).otherwise(score).alias("silhouette"))
    means = scored.groupBy("k").agg(F.avg("silhouette").alias("mean_silhouette"))
    best = F.col("k") == F.max_by("k", F.struct("mean_silhouette", -F.col("k"))).over(Window.partitionBy())
    return (scored.join(means.withColumn("best", best), "k")
            .select("k", "item_index", "item", "cluster", "silhouette", "mean_silhouette", "best"))


def cluster_summary(labels: DataFrame, k: int = DEFAULT_CLUSTERS) -> DataFrame:
    """Per non-empty cluster: size, share and sorted members; plus the largest,
    smallest and mean (``items / k``) size on every row."""
    items = labels.select(F.count(F.lit(1))).scalar()
    per = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                        F.sort_array(F.collect_list("item")).alias("members"))
    sizes = per.select(F.struct(F.max("size").alias("mx"), F.min("size").alias("mn")).alias("s")).scalar()
    return per.select("cluster", "size", (F.lit(100.0) * F.col("size") / items).alias("share_pct"), "members",
                      sizes["mx"].alias("largest"), sizes["mn"].alias("smallest"),
                      (items / F.lit(float(k))).alias("mean_size"))


def _fix_sign(vec: list[float]) -> list[float]:
    """Flip a vector so its largest-magnitude entry (the first on a tie) is positive."""
    best = max(range(len(vec)), key=lambda i: (abs(vec[i]), -i))
    return [-v for v in vec] if vec[best] < 0 else list(vec)


def project_items_2d(matrix: DataFrame, labels: DataFrame) -> DataFrame:
    """``(item_index, item, x, y, cluster, x_spread, y_spread)`` by principal components.

    Rows are centred on the mean profile; x and y are the projections on the
    two leading eigenvectors of the covariance (signs fixed so that each
    eigenvector's largest-magnitude entry is positive). The 2-column
    component matrix has one entry per top item and is the only value
    brought to the driver.
    """
    vectors = _vectors(matrix)
    mean = vectors.select(vector_to_array(Summarizer.mean(F.col("features"))).alias("m")).scalar()
    centred = (with_scalars(vectors, _mean=mean)
               .select("item_index", "item", F.zip_with(vector_to_array("features"), F.col("_mean"),
                                                        lambda a, b: a - b).alias("c")).persist())
    try:
        model = PCA(k=2, inputCol="v", outputCol="p").fit(centred.select(array_to_vector("c").alias("v")))
        pc = model.pc.toArray()
        axes = [_fix_sign([float(pc[i, j]) for i in range(pc.shape[0])]) for j in range(2)]
        for axis in axes:
            if any(math.isnan(v) for v in axis):
                raise ValueError("principal components are undefined for this matrix")

        def project(axis):
            lit = F.array(*[F.lit(v) for v in axis])
            return F.aggregate(F.zip_with(F.col("c"), lit, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)

        xy = centred.select("item_index", "item", project(axes[0]).alias("x"), project(axes[1]).alias("y"))
        spread = xy.select(F.struct((F.max("x") - F.min("x")).alias("xs"),
                                    (F.max("y") - F.min("y")).alias("ys")).alias("s")).scalar()
        out = (xy.join(labels.select("item_index", "cluster"), "item_index", "left")
               .select("item_index", "item", "x", "y", "cluster", spread["xs"].alias("x_spread"),
                       spread["ys"].alias("y_spread")))
        return out
    finally:
        centred.unpersist()


def profile_neighbours(matrix: DataFrame, k: int = 30) -> DataFrame:
    """``(item, rank, neighbour, distance)``: each item's nearest profiles.

    ``k`` is capped at ``items - 1``. Ties go to the smaller item index. The
    matrix (one row per top item) reaches every row as one scalar value, so
    each item ranks all others locally, without a join.
    """
    rows = matrix.select(F.sort_array(F.collect_list(
        F.struct("item_index", "item", F.col("counts").cast("array<double>").alias("v")))).alias("m")).scalar()
    items = matrix.select(F.count(F.lit(1))).scalar()
    me = F.col("counts").cast("array<double>")
    others = F.filter("_rows", lambda r: r["item_index"] != F.col("item_index"))
    scored = F.transform(others, lambda r: F.struct(F.sqrt(_squared_distance(me, r["v"])).alias("distance"),
                                                    r["item_index"].alias("j"), r["item"].alias("neighbour")))
    nearest = F.slice(F.array_sort(scored), 1, F.col("_k"))
    ranked = with_scalars(matrix, _rows=rows, _k=F.least(F.lit(k), items - 1).cast("int"))
    return (ranked.select("item", F.posexplode(nearest).alias("pos", "nb"))
            .select("item", (F.col("pos") + 1).cast("int").alias("rank"), F.col("nb.neighbour").alias("neighbour"),
                    F.col("nb.distance").alias("distance")))


def cluster_mates(matrix: DataFrame, labels: DataFrame) -> DataFrame:
    """``(item_index, item, cluster, mates, distances)``: the other items of each item's cluster, nearest profile first.

    Ties go to the smaller item index. An item alone in its cluster has empty arrays.
    """
    me = F.col("counts").cast("array<double>")
    points = matrix.join(labels.select("item_index", "cluster"), "item_index").select("item_index", "item", "cluster", me.alias("v"))
    rows = points.select(F.collect_list(F.struct("item_index", "item", "cluster", "v"))).scalar()
    mates = F.filter("_rows", lambda r: (r["cluster"] == F.col("cluster")) & (r["item_index"] != F.col("item_index")))
    nearest = F.array_sort(F.transform(mates, lambda r: F.struct(
        F.sqrt(_squared_distance(F.col("v"), r["v"])).alias("distance"), r["item_index"].alias("j"), r["item"].alias("item"))))
    return with_scalars(points, _rows=rows).withColumn("nearest", nearest).select(
        "item_index", "item", "cluster", F.transform("nearest", lambda r: r["item"]).alias("mates"),
        F.transform("nearest", lambda r: r["distance"]).alias("distances"))
