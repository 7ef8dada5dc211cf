"""How deep people are in the network's core."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.network.ties import both_ways, people, ties
from linkstats.session import new_folder, written


def _lowered(asked: DataFrame) -> DataFrame:
    """``a, before, core`` of everyone whose core ``a_core`` is too high for the cores of the people they know.

    The new one is the largest k such that k of those have a ``core`` of k or more.
    People known with the same core are counted before any are compared, so
    that nobody's window is longer than their own core.
    """
    counted = asked.groupBy("a", "a_core", F.least("a_core", "core").alias("core")).agg(F.count("*").alias("n"))
    from_above = Window.partitionBy("a").orderBy(F.desc("core"))
    at_least = counted.select("a", "a_core", "core", F.sum("n").over(from_above).alias("n"))
    supported = at_least.groupBy("a", F.col("a_core").alias("before")).agg(F.max(F.least("core", "n")).alias("core"))
    return supported.where("core < before")


def network_core(profiles: DataFrame, friendships: DataFrame) -> DataFrame:
    """Per person ``id`` the ``core``: the largest k for which they belong to a group where everyone knows k others of it.

    Two people know each other if either lists the other; who knows nobody has
    core 0. Everyone starts with the number of people they know, which is too
    high, and lowers it as long as too few of those have as much. Only people
    who lose such support are looked at in the next round; the result no longer
    changes when there are none.

    Rounds soon concern few people. What a round is about is therefore stored by
    itself: Spark sees how small it is and sends it to the ties and cores, which
    stay where they are.
    """
    folder = new_folder(profiles.sparkSession, "core")
    known = written(both_ways(ties(friendships)), f"{folder}/known")
    cores = written(known.groupBy("a").agg(F.count("*").alias("core")), f"{folder}/numbers-known")
    asked, turn = known.join(cores.withColumnRenamed("core", "a_core"), "a"), 0
    while True:
        lowered = written(_lowered(asked.join(cores.toDF("b", "core"), "b")), f"{folder}/lowered-{turn}")
        if lowered.isEmpty():
            break
        changed = cores.join(lowered.select("a", F.col("core").alias("lower")), "a", "left")
        cores = written(changed.select("a", F.coalesce("lower", "core").alias("core")), f"{folder}/cores-{turn}")
        lost = known.join(lowered.select(F.col("a").alias("b"), F.col("core").alias("lower"), "before"), "b")
        lost = written(lost.select("a", "lower", "before").distinct(), f"{folder}/lost-{turn}")
        doubtful = lost.join(cores, "a").where("core > lower AND core <= before").select("a", F.col("core").alias("a_core")).distinct()
        doubtful = written(doubtful, f"{folder}/doubtful-{turn}")
        asked, turn = written(known.join(doubtful, "a"), f"{folder}/asked-{turn}"), turn + 1
    found = people(profiles, friendships).join(cores.select(F.col("a").alias("id"), "core"), "id", "left")
    return found.select("id", F.coalesce("core", F.lit(0)).cast("bigint").alias("core"))
