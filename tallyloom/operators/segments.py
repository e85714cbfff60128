"""Segmentation: principal components, display jitter and k-means clusters.

Fitting runs as distributed MLlib jobs; only model-sized results reach the
driver (a features x features covariance, k centroids, per-column standard
deviations). Scores and labels are then added with column expressions, so
scoring never leaves the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class PcaModel:
    """Centred principal components of a feature set.

    ``loadings[j]`` is component ``j``'s unit eigenvector, signed so that its
    entry of largest magnitude is positive; ``ratios[j]`` is its eigenvalue over
    the sum of all eigenvalues; ``means`` are the feature means used to centre.
    """

    features: tuple[str, ...]
    means: tuple[float, ...]
    loadings: tuple[tuple[float, ...], ...]
    ratios: tuple[float, ...]


def pca_fit(df: DataFrame, features: Sequence[str], k: int = 2) -> PcaModel:
    """Fit ``k`` principal components of the (unscaled) features' covariance."""
    features = list(features)
    cols = [F.col(c).cast("double").alias(c) for c in features]
    vec = VectorAssembler(inputCols=features, outputCol="__features").transform(df.select(*cols))
    model = PCA(k=k, inputCol="__features", outputCol="__pca").fit(vec.select("__features"))
    pc = model.pc.toArray()
    loadings = []
    for j in range(k):
        v = pc[:, j].copy()
        if v[int(np.argmax(np.abs(v)))] < 0:
            v = -v
        loadings.append(tuple(float(x) for x in v))
    means_row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in features]).first()
    means = tuple(float(means_row[c]) for c in features)
    ratios = tuple(float(r) for r in model.explainedVariance.toArray()[:k])
    return PcaModel(tuple(features), means, tuple(loadings), ratios)


def pca_variance_table(spark, model: PcaModel) -> DataFrame:
    """``component, explained_variance_ratio, loadings`` (model-sized)."""
    rows = [(j, model.ratios[j], list(model.loadings[j])) for j in range(len(model.ratios))]
    schema = T.StructType(
        [
            T.StructField("component", T.IntegerType()),
            T.StructField("explained_variance_ratio", T.DoubleType()),
            T.StructField("loadings", T.ArrayType(T.DoubleType())),
        ]
    )
    return spark.createDataFrame(rows, schema)


def pca_score(model: PcaModel, j: int) -> Column:
    """Component ``j`` score of a row: centred features dotted with the loadings."""
    terms = [
        (F.col(c).cast("double") - F.lit(m)) * F.lit(w)
        for c, m, w in zip(model.features, model.means, model.loadings[j])
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def pca_project(df: DataFrame, model: PcaModel, keep: Sequence[str], prefix: str = "pca") -> DataFrame:
    """``keep`` columns plus one score column per component (``pca0``, ``pca1``...)."""
    scores = [pca_score(model, j).alias(f"{prefix}{j}") for j in range(len(model.loadings))]
    return df.select(*keep, *scores)


def _uniform(key: Column, column: str, seed: int, draw: int) -> Column:
    """A uniform value in (0, 1) from a 64-bit hash of key, column, seed and draw.

    Depends only on the row's key, never on partitioning or task order, so the
    noise is identical on every rerun and after any task retry.
    """
    h = F.xxhash64(key, F.lit(column), F.lit(seed), F.lit(draw))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def standard_normal(key: Column, column: str, seed: int, clip: float = 6.0) -> Column:
    """Box-Muller normal draw per key, truncated to +-``clip``."""
    u1, u2 = _uniform(key, column, seed, 1), _uniform(key, column, seed, 2)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.greatest(F.lit(-clip), F.least(F.lit(clip), z))


def gaussian_jitter(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    alpha: float = 0.05,
    seed: int = 0,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Add normal noise with sd = ``alpha`` x the column's sample sd.

    Meant for plots where points overlap. Output columns are ``names`` (by
    default ``<column>_jitter``). The sample sds come from one aggregate row.
    """
    columns = list(columns)
    names = list(names or [f"{c}_jitter" for c in columns])
    sds = df.agg(*[F.stddev_samp(c).alias(c) for c in columns]).first()
    out = {}
    for c, name in zip(columns, names):
        sd = float(sds[c]) if sds[c] is not None else 0.0
        out[name] = F.col(c) + F.lit(alpha * sd) * standard_normal(F.col(key), c, seed)
    return df.withColumns(out)


def _sq_dist(arr: Column, center: Sequence[float]) -> Column:
    diffs = F.zip_with(arr, F.array(*[F.lit(float(x)) for x in center]), lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def nearest_center(arr: Column, centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by Euclidean distance (lowest index on ties)."""
    dists = [_sq_dist(arr, c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for i, d in enumerate(dists):
        expr = F.when(d == best, F.lit(i)) if expr is None else expr.when(d == best, F.lit(i))
    return expr.cast("int")


def nearest_rows(columns: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """``nearest_center`` for many rows. ``columns`` has one line per coordinate;
    they are added up in the same order, so that both agree to the last digit."""
    dists = np.zeros((len(centers), columns.shape[1]))
    for values, at in zip(columns, centers.T):
        dists += (values - at[:, None]) ** 2
    return np.where(np.isnan(dists), np.inf, dists).argmin(axis=0)


def cluster_sums(points: DataFrame, centers: Sequence[Sequence[float]], before: Sequence[Sequence[float]] | None) -> DataFrame:
    """``cluster, n, moved, total`` of the rows nearest to each centre: their
    number, how many of them were nearest to another one ``before`` (all, if it
    is None) and the sum of their vectors in the array column ``__a``."""
    now, old = np.array(centers), None if before is None else np.array(before)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, moved, total = np.zeros(len(now), np.int64), np.zeros(len(now), np.int64), np.zeros(now.shape)
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, now.shape[1])
            columns = np.ascontiguousarray(rows.T)
            label = nearest_rows(columns, now)
            changed = np.ones(len(label), bool) if old is None else label != nearest_rows(columns, old)
            n += np.bincount(label, minlength=len(now))
            moved += np.bincount(label[changed], minlength=len(now))
            for i in range(len(now)):
                total[i] += rows[label == i].sum(axis=0)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": n[used], "moved": moved[used], "total": list(total[used])})

    parts = points.select("__a").mapInArrow(run, "cluster int, n long, moved long, total array<double>")
    total = vector_to_array(Summarizer.sum(array_to_vector("total"))).alias("total")
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("moved").alias("moved"), total)


def kmeans_cluster(
    df: DataFrame,
    key: str,
    features: str,
    k: int = 4,
    seed: int = 7,
    max_iter: int = 300,
    keep: bool = False,
) -> DataFrame:
    """``key, cluster`` for each row, ``cluster`` in ``0 .. k-1``.

    ``features`` is an array column. MLlib's k-means (k-means|| start, zero
    tolerance, at most ``max_iter`` steps) finds the starting centres; Lloyd
    steps then go on until the assignment no longer changes, so every centroid is
    exactly the mean of its members and every row sits in the cluster of its
    nearest centroid. A cluster that runs empty starts again at the row farthest
    from its centre; there are fewer clusters only if there are fewer than ``k``
    distinct vectors. Clusters are numbered by ascending
    first coordinate of their centroid. With ``keep`` every input column is
    returned beside ``cluster``; otherwise only ``key`` and ``cluster``. A
    row whose vector is null has no nearest centroid: it is kept, with a null
    cluster, and takes no part in fitting.
    """
    arr = F.col(features).cast("array<double>")
    points = df.select(arr.alias("__a")).filter(F.col("__a").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(
            k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="__v", predictionCol="__p"
        ).fit(points.select(array_to_vector("__a").alias("__v")))
        centers = [[float(x) for x in c] for c in model.clusterCenters()]
        before, seen = None, set()
        while True:
            # One pass: the means under this assignment, and how many rows moved into it.
            stats = cluster_sums(points, centers, before).collect()
            means = {r["cluster"]: [float(x) / r["n"] for x in r["total"]] for r in stats}
            empty = [i for i in range(len(centers)) if i not in means]
            if empty and means:
                distance = F.least(*[_sq_dist(F.col("__a"), c) for c in centers], F.lit(float("inf")))
                far = points.select(distance.alias("d"), "__a").orderBy(F.desc("d"), "__a").first()
                before = None
                if far["d"] > 0:
                    centers[empty[0]] = [float(x) for x in far["__a"]]
                else:
                    centers = [c for i, c in enumerate(centers) if i in means]
                continue
            if not any(r["moved"] for r in stats):
                break
            before, centers = centers, [means[i] for i in range(len(centers))]
            if tuple(map(tuple, centers)) in seen and centers != before:
                raise RuntimeError("the clusters swing between assignments of equal quality")
            seen.add(tuple(map(tuple, centers)))
    finally:
        points.unpersist()
    order = sorted(range(len(centers)), key=lambda i: (centers[i][0], i))
    rank = {old: new for new, old in enumerate(order)}
    label = nearest_center(arr, centers)
    relabel = None
    for old, new in rank.items():
        test = label == F.lit(old)
        relabel = F.when(test, F.lit(new)) if relabel is None else relabel.when(test, F.lit(new))
    kept = [F.col(c) for c in df.columns] if keep else [F.col(key)]
    return df.select(*kept, relabel.cast("int").alias("cluster"))
