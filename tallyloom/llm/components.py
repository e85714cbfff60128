"""Connected components of a link table, by alternating star contractions.

Each round rewires every node to the smallest neighbour it can see, first
towards larger neighbours, then towards smaller ones, until nothing changes.
The link table never grows, no node's links meet in one place beyond a grouped
minimum, and a long chain shrinks by a constant factor a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.col("u"), F.col("v")).union(links.select(F.col("v"), F.col("u")))


def _towards_minimum(sides: DataFrame, larger: bool) -> DataFrame:
    low = sides.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    met = sides.join(low, "u")
    moved = met.filter("v > u" if larger else "v < u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    if not larger:
        moved = moved.union(low.select("u", F.col("low").alias("v")))
    return moved.filter("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach.

    ``links`` has two long columns ``u`` and ``v``; direction and repeats do not
    matter, links with a null end are ignored. Returns ``node``, ``component``
    for nodes that reach a smaller one; all other nodes are their own component.
    Lineage is cut with a checkpoint in the shared folder after every round.
    """
    now = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    now = now.filter(links["u"].isNotNull() & links["v"].isNotNull()).filter("u != v").distinct().checkpoint()
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        now = _towards_minimum(_towards_minimum(_both_ways(now), larger=True), larger=False).checkpoint()
