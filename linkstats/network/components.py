"""Connected components of a large link table, by alternating star contraction.

Each round points every node's larger neighbours, then its smaller ones, at the
smallest node it knows. Long chains shrink to stars in a number of rounds that
grows with the logarithm of the graph, and every step is an aggregate and an
equi-join: no component is ever gathered in one task or on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.session import new_folder, written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for links ``(a, b)`` in either direction.

    Only linked nodes appear, and a component's own smallest node is left out.
    Links of a node with itself and repeated links change nothing.
    """
    folder = new_folder(links.sparkSession, "components")
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).where("node <> component")
    stars = written(pairs.distinct(), f"{folder}/links")
    before, turn = None, 0
    while before != (state := _state(stars)):
        larger = written(_point_larger(stars), f"{folder}/larger-{turn}")
        before, stars = state, written(_point_smaller(larger), f"{folder}/smaller-{turn}")
        turn += 1
    return stars


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _point_larger(stars: DataFrame) -> DataFrame:
    """Every node points its larger neighbours at the smallest of its neighbours and itself."""
    both = stars.select("node", F.col("component").alias("next")).unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("next")))
    least = both.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
    return both.where("next > node").join(least, "node").select(F.col("next").alias("node"), F.col("least").alias("component")).distinct()


def _point_smaller(stars: DataFrame) -> DataFrame:
    """Every node points itself and its smaller neighbours at the smallest of them."""
    least = stars.groupBy("node").agg(F.min("component").alias("least"))
    moved = stars.join(least, "node").where("component > least").select(F.col("component").alias("node"), F.col("least").alias("component"))
    return moved.unionByName(least.select("node", F.col("least").alias("component"))).distinct()
