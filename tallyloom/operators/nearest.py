"""The exact nearest neighbours of every vector.

Equal vectors are searched once. The rest are dealt to lists by their nearest
pivot, and each list knows its radius. A vector first looks within its own list,
which bounds how far its neighbours can be; by the triangle inequality only lists
that reach into this bound can hold nearer ones, and only these are searched. The
pivots decide how much is skipped, never what is found.

Lists beyond a set size are split, and so are the vectors that ask in one list, so
no task holds more than a bounded number of either.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pivots are held by the driver and by every task.
MAX_LISTS = 4096
ASKING = 50_000


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def rough_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows, at most ``slack`` off."""
    return (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T


def slack(a: np.ndarray, b: np.ndarray) -> float:
    return 1e-12 * a.shape[1] * (1 + (a**2).sum(1).max() + (b**2).sum(1).max())


def own_bound(vectors: np.ndarray, count: int) -> np.ndarray:
    """How far each vector's ``count`` nearest in ``vectors`` lie, itself
    included; infinite if there are fewer."""
    if len(vectors) < count:
        return np.full(len(vectors), np.inf)
    off, out = slack(vectors, vectors), []
    for at in range(0, len(vectors), 1000):
        squares = rough_squares(vectors[at : at + 1000], vectors)
        out.append(np.partition(squares, count - 1, axis=1)[:, count - 1])
    return np.sqrt(np.maximum(np.concatenate(out), 0) + off)


def search(rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """For each asking vector the ``count`` nearest ids of a list within its bound."""
    asks = rows["reach"].notna().to_numpy()
    held, asking = rows[~asks], rows[asks]
    found = [pd.DataFrame({"v": np.zeros(0, int), "id": np.zeros(0, int), "distance": np.zeros(0)})]
    if len(held) and len(asking):
        lists, of, ids = matrix(held["vector"]), held["ids"].to_numpy(), held["ids"].str.len().to_numpy()
        for at in range(0, len(asking), 1000):
            some = asking.iloc[at : at + 1000]
            vectors = matrix(some["vector"])
            row, near = np.nonzero(rough_squares(vectors, lists) <= some["reach"].to_numpy()[:, None] ** 2 + slack(vectors, lists))
            distance = np.sqrt(((vectors[row] - lists[near]) ** 2).sum(1))
            many = ids[near]
            pairs = pd.DataFrame({
                "v": np.repeat(some["v"].to_numpy()[row], many), "distance": np.repeat(distance, many),
                "id": np.concatenate(of[near]) if len(near) else np.zeros(0, int),
            })
            pairs = pairs.sort_values(["v", "distance", "id"])
            found.append(pairs[pairs.groupby("v").cumcount() < count])
    return pd.concat(found)[["v", "id", "distance"]]


def nearest(df: DataFrame, key: str, vector: str, k: int = 10, list_size: int = 5_000) -> DataFrame:
    """``key``, ``rank`` (1 to ``k``), ``neighbour_id`` and the Euclidean
    ``distance`` of every row's nearest other rows, ties to the smaller key.

    ``key`` is a unique long and all vectors have the same length; rows without a
    vector neither get neighbours nor are any.
    """
    items = df.filter(F.col(vector).isNotNull()).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    # Of equal vectors nobody needs more than the first k others.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    once = items.withColumn("n", first).filter(F.col("n") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    once = once.withColumn("v", F.monotonically_increasing_id()).checkpoint()
    lists = min(MAX_LISTS, -(-once.count() // list_size))
    if not lists:
        return items.select(F.col("id").alias(key), F.lit(0).alias("rank"), F.col("id").alias("neighbour_id"), F.lit(0.0).alias("distance"))
    pivots = matrix(once.orderBy(F.xxhash64("vector"), "v").limit(lists).select("vector").toPandas()["vector"])

    def place(frames):
        for frame in frames:
            away = np.sqrt(np.maximum(rough_squares(matrix(frame["vector"]), pivots), 0))
            yield frame.assign(list=away.argmin(axis=1), away=away.min(axis=1))

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in once.schema)
    placed = once.mapInPandas(place, f"{kept}, list int, away double").checkpoint()
    sizes = placed.groupBy("list").agg(F.max("away").alias("radius"), F.count("*").alias("size")).toPandas().set_index("list")
    radius = sizes["radius"].reindex(range(lists), fill_value=-np.inf).to_numpy()
    parts = np.ceil(sizes["size"].reindex(range(lists), fill_value=0).to_numpy() / list_size).astype(int)
    placed = placed.withColumn("part", F.pmod("v", F.array(*map(F.lit, np.maximum(parts, 1).tolist()))[F.col("list")]).cast("int"))

    def bound(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = matrix(rows["vector"])
        reach = own_bound(vectors, k + 1)
        away = np.sqrt(np.maximum(rough_squares(vectors, pivots), 0))
        off = 2 * np.sqrt(slack(vectors, pivots))
        return rows[["v", "vector"]].assign(reach=reach, lists=[np.flatnonzero(a - radius <= r + off) for a, r in zip(away, reach)])

    kind = once.schema["vector"].dataType.simpleString()
    asked = placed.groupBy("list", "part").applyInPandas(bound, f"v long, vector {kind}, reach double, lists array<int>").checkpoint()
    visits = dict(asked.select(F.explode("lists").alias("list")).groupBy("list").count().collect())
    turns = F.array(*[F.lit(-(-visits.get(n, 1) // ASKING)) for n in range(lists)])[F.col("list")]
    halves = F.array(*map(F.lit, parts.tolist()))[F.col("list")]
    asking = asked.withColumn("list", F.explode("lists")).withColumn("part", F.explode(F.sequence(F.lit(0), halves - 1)))
    asking = asking.select("list", "part", F.pmod(F.xxhash64("v"), turns).cast("int").alias("turn"), "v", "vector", "reach", F.lit(None).cast("array<long>").alias("ids"))
    held = placed.withColumn("turn", F.explode(F.sequence(F.lit(0), turns.cast("int") - 1)))
    held = held.select("list", "part", "turn", "v", "vector", F.lit(None).cast("double").alias("reach"), "ids")
    found = asking.union(held).groupBy("list", "part", "turn").applyInPandas(lambda rows: search(rows, k + 1), "v long, id long, distance double")
    best = found.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("distance", "id"))).filter(F.col("n") <= k + 1)
    best = best.groupBy("v").agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("near"))
    members = items.join(once.select("vector", "v"), "vector").select("id", "v").join(best, "v")
    others = F.slice(F.filter("near", lambda e: e["id"] != F.col("id")), 1, k)
    ranked = members.withColumn("others", others).select("id", F.posexplode("others").alias("rank", "other"))
    return ranked.select(F.col("id").alias(key), (F.col("rank") + 1).alias("rank"), F.col("other.id").alias("neighbour_id"), F.col("other.distance").alias("distance"))
