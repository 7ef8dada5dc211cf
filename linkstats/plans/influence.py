"""How influential people are, by who lists them.

A person passes their score on to the people they list, in equal parts, so a
listing by someone influential who lists few others counts most. The scores
are found by passing them on until they settle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.session import new_folder, placed, written


def passed_along(links: DataFrame, received: DataFrame, tolerance: float) -> DataFrame:
    """``id, received`` of everyone to whom the listings ``person_id, friend_id, part`` pass on what is more than ``tolerance``."""
    passing = received.where(F.col("received") > tolerance).select(F.col("id").alias("person_id"), "received")
    return links.join(passing, "person_id").groupBy(F.col("friend_id").alias("id")).agg(F.sum(F.col("received") * F.col("part")).alias("received"))


def influence_scores(friendships: DataFrame, profiles: DataFrame, passed_on: float = 0.85, tolerance: float = 3e-5) -> DataFrame:
    """``id, name, score`` of everyone with a profile, a listing or a listed friend; the scores sum to 1.

    A share of ``passed_on`` goes to the people listed (to everyone alike, if a
    person lists nobody else), the rest to everyone alike. Repeated listings
    count once and listing oneself does not count.

    What goes to everyone alike is the same for all. It is taken as 1, and the
    scores are divided by their sum in the end. In each round people pass on
    what they received in the round before, and a score is the sum of all that
    was received. Amounts up to ``tolerance`` are not passed on, which lowers no
    score by more than that share of it a round; rounds end when all are as small.

    The listings stay where the people who list are, so only what is passed on
    moves. It is written to the session's shared folder, and plans do not grow.
    """
    spark = profiles.sparkSession
    folder = new_folder(spark, "influence")
    pairs = friendships.select("person_id", "friend_id")
    links = pairs.where("person_id <> friend_id").distinct()
    listed = links.groupBy("person_id").agg((passed_on / F.count(F.lit(1))).alias("part"))
    links = placed(links.join(listed, "person_id"), "person_id")
    ids = profiles.select("id").unionAll(pairs.select("person_id")).unionAll(pairs.select("friend_id")).distinct()
    received, paths = written(ids.withColumn("received", F.lit(1.0)), f"{folder}/round-0"), [f"{folder}/round-0"]
    while not received.where(F.col("received") > tolerance).isEmpty():
        paths.append(f"{folder}/round-{len(paths)}")
        received = written(passed_along(links, received, tolerance), paths[-1])
    links.unpersist()
    scores = written(spark.read.schema(received.schema).parquet(*paths).groupBy("id").agg(F.sum("received").alias("score")), f"{folder}/scores")
    total = scores.agg(F.sum("score")).first()[0]
    scores = scores.select("id", (F.col("score") / F.lit(total)).alias("score"))
    return scores.join(profiles.select("id", "name"), "id", "left").select("id", "name", "score")
