"""Statistics of everything within a distance, without writing pairs.

Points on a sphere are put into the cubes of a grid in space, where neither the
180th meridian nor the poles are special. A point is sent to every cube that it
may be near to and is judged in its own. A crowded cube is dealt to several tasks:
each judges a part of its points against all that are near.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import bounded_broadcast

EARTH_METRES = 6_371_000.0
AXES = ("x", "y", "z")


def _position(latitude: str, longitude: str) -> dict[str, Column]:
    """Metres from the sphere's centre along three axes."""
    up, round_ = F.radians(latitude), F.radians(longitude)
    level = F.cos(up) * EARTH_METRES
    return {"x": level * F.cos(round_), "y": level * F.sin(round_), "z": F.sin(up) * EARTH_METRES}


def _medians(points: pd.DataFrame, reach: float) -> pd.DataFrame:
    points = points.sort_values("value", ignore_index=True)
    judged = np.flatnonzero(points["judged"].to_numpy())
    place, value = points[list(AXES)].to_numpy(), points["value"].to_numpy(float)
    count, median = np.zeros(len(judged), np.int64), np.full(len(judged), np.nan)
    step = max(1, (1 << 21) // len(points))
    for at in range(0, len(judged), step):
        some = judged[at : at + step]
        apart = sum((place[some, None, axis] - place[None, :, axis]) ** 2 for axis in range(3))
        apart[np.arange(len(some)), some] = np.inf
        # Row by row, the neighbours come in order of their value.
        row, near = np.nonzero(apart <= reach**2)
        many = np.bincount(row, minlength=len(some))
        first, held = np.cumsum(many) - many, many > 0
        low, high = (near[(first + half)[held]] for half in ((many - 1) // 2, many // 2))
        count[at : at + step] = many
        median[at : at + step][held] = (value[low] + value[high]) / 2
    return pd.DataFrame({"key": points["key"].to_numpy()[judged], "neighbours": count, "median": median})


def nearby_median(
    df: DataFrame, key: str, group: str, latitude: str, longitude: str, value: str,
    metres: float, cube_metres: float | None = None, task_points: int = 20_000,
) -> DataFrame:
    """``key``, ``neighbours``, ``median``: for every row, how many other rows of
    the same ``group`` lie at most ``metres`` away along the earth's surface, and
    the median of their ``value`` (null without any).

    ``key`` is a unique long; rows without a position or group have no neighbours
    and are none. ``task_points`` bounds how many points of a cube one task judges.
    """
    side = cube_metres or 4 * metres
    # The straight line between two points that are ``metres`` apart on the surface.
    reach = 2 * EARTH_METRES * np.sin(metres / 2 / EARTH_METRES)
    columns = {"key": F.col(key), "group": F.col(group), "value": F.col(value).cast("double"), **_position(latitude, longitude)}
    points = df.select(*[c.alias(name) for name, c in columns.items()])
    home = F.struct(*[F.floor(F.col(a) / side).alias(a) for a in AXES])
    placed = points.dropna(subset=["group", *AXES]).withColumn("home", home)
    crowds = placed.groupBy("group", F.col("home").alias("cube")).agg(F.ceil(F.count("*") / task_points).alias("parts"))

    near = placed
    for a in AXES:
        cubes = F.sequence(F.floor((F.col(a) - metres) / side), F.floor((F.col(a) + metres) / side))
        near = near.withColumn(f"to_{a}", F.explode(cubes))
    near = near.withColumn("cube", F.struct(*[F.col(f"to_{a}").alias(a) for a in AXES])).drop(*[f"to_{a}" for a in AXES])
    # Cubes that are nobody's home have no parts and drop out here.
    near = near.join(bounded_broadcast(crowds), ["group", "cube"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    own = (F.col("cube") == F.col("home")) & (F.pmod(F.xxhash64("key"), "parts") == F.col("part"))
    sent = near.select("group", "cube", "part", "key", "value", *AXES, own.alias("judged"))
    found = sent.groupBy("group", "cube", "part").applyInPandas(
        lambda points: _medians(points, reach), "key long, neighbours long, median double"
    )
    found = found.withColumn("median", F.nanvl("median", F.lit(None).cast("double")))
    unplaced = points.filter(F.coalesce(*[F.when(F.col(c).isNull(), 1) for c in ("group", *AXES)]).isNotNull())
    return found.union(unplaced.select("key", F.lit(0).cast("long"), F.lit(None).cast("double"))).withColumnRenamed("key", key)
