"""Item segmentation: principal-component scores of binary item features,
k-means clusters on the scores, jittered scores for display and a score
filter, plus k-means on raw embedding vectors.

Only model-sized values (feature means, loadings, centroids, two standard
deviations) reach the driver; scores, labels and noise are column
expressions evaluated where the rows live.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.operators.nearest import nearest
from tallyloom.operators.segments import (
    gaussian_jitter,
    kmeans_cluster,
    pca_fit,
    pca_project,
    pca_variance_table,
)
from tallyloom.sources import read_table


def pca_variance(spark: SparkSession, items: DataFrame, features: Sequence[str], k: int = 2) -> DataFrame:
    """``component, explained_variance_ratio, loadings`` of the centred features."""
    return pca_variance_table(spark, pca_fit(items, features, k))


def pca_scores(items: DataFrame, key: str, features: Sequence[str], k: int = 2) -> DataFrame:
    """``key, pca0, pca1, ...``: centred features dotted with the loadings."""
    return pca_project(items, pca_fit(items, features, k), [key])


def jittered_scores(
    items: DataFrame, key: str, features: Sequence[str], alpha: float = 0.05, seed: int = 0
) -> DataFrame:
    """Scores plus ``jitter0, jitter1``: noise with sd ``alpha`` x the score's sd."""
    scores = pca_scores(items, key, features)
    return gaussian_jitter(scores, ["pca0", "pca1"], key, alpha, seed, ["jitter0", "jitter1"])


def product_segments(
    items: DataFrame,
    key: str,
    features: Sequence[str],
    score: str,
    lo: float,
    hi: float,
    k: int = 4,
    alpha: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Two component scores, ``k`` clusters of the score points, jittered scores,
    and finally the inclusive ``lo <= score <= hi`` filter (applied last, so the
    model is fitted on all items)."""
    model = pca_fit(items, features, 2)
    scored = pca_project(items, model, [key, score])
    clustered = kmeans_cluster(
        scored.withColumn("__pt", F.array("pca0", "pca1")), key, "__pt", k=k, keep=True
    ).drop("__pt")
    jittered = gaussian_jitter(clustered, ["pca0", "pca1"], key, alpha, seed, ["jitter0", "jitter1"])
    return jittered.filter(F.col(score).between(lo, hi)).select(
        key, score, "pca0", "pca1", "jitter0", "jitter1", "cluster"
    )


def recommend(
    items: DataFrame, key: str, features: Sequence[str], score: str, picks: int = 3, k: int = 4
) -> DataFrame:
    """Every item with its component scores and its cluster of taste; ``pick``
    numbers the best items of the ``picks`` best clusters, so that no two come
    from the same one. Equal scores go to the smaller key."""
    scored = pca_project(items, pca_fit(items, features, 2), [key, score])
    points = scored.withColumn("point", F.array("pca0", "pca1"))
    clustered = kmeans_cluster(points, key, "point", k=k, keep=True).drop("point")
    best = clustered.groupBy("cluster").agg(F.min(F.struct((-F.col(score)).alias("low"), F.col(key))).alias("best"))
    # One row per cluster is left, so the numbering window is small.
    place = F.row_number().over(Window.orderBy("best"))
    chosen = best.select(F.col(f"best.{key}").alias(key), place.alias("pick")).filter(F.col("pick") <= picks)
    return clustered.join(F.broadcast(chosen), key, "left").select(key, score, "pca0", "pca1", "cluster", "pick")


def embedding_clusters(embeddings: DataFrame, k: int = 4) -> DataFrame:
    """``vec_id, cluster`` for every embedding vector."""
    return kmeans_cluster(embeddings, "vec_id", "embedding", k=k)


def run_kmeans_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return embedding_clusters(read_table(spark, data_dir, "embeddings"))


def run_nearest_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items most similar to every item, exactly."""
    return nearest(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", k)
