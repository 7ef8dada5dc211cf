"""How closed people's circles are: how many of those they know also know each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.network.ties import both_ways, people, ties
from linkstats.session import new_folder, written

FRIEND_CIRCLES_SQL = """
WITH people AS (SELECT id FROM profiles UNION SELECT person_id FROM friendships UNION SELECT friend_id FROM friendships),
known AS (SELECT person_id AS a, friend_id AS b FROM friendships WHERE person_id <> friend_id
          UNION SELECT friend_id, person_id FROM friendships WHERE person_id <> friend_id),
numbers AS (SELECT a AS id, count(*) AS n_known FROM known GROUP BY a),
pairs AS (SELECT x.a AS id, count(*) AS n_pairs
          FROM known x JOIN known y ON y.a = x.a AND y.b > x.b JOIN known z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT id, coalesce(n_known, 0), coalesce(n_pairs, 0),
       CASE WHEN n_known >= 2 THEN coalesce(n_pairs, 0)::DOUBLE / (n_known * (n_known - 1) / 2) END
FROM people LEFT JOIN numbers USING (id) LEFT JOIN pairs USING (id)
"""


def friend_circles(profiles: DataFrame, friendships: DataFrame) -> DataFrame:
    """Per person ``id``: ``n_known``, ``n_pairs`` of them who know each other, and the ``share`` of all such pairs.

    Two people know each other if either lists the other. ``share`` is null for
    whoever knows fewer than two people.

    Every tie points from the person who knows fewer people to the one who knows
    more. Each group of three then has one member with two ties leading out, and
    nobody has more of those than about the square root of twice all ties: someone
    known by millions has hardly any. So the pairs that are looked up stay few,
    however popular people are.
    """
    folder = new_folder(profiles.sparkSession, "circles")
    pairs = written(ties(friendships), f"{folder}/ties")
    n_known = written(both_ways(pairs).groupBy(F.col("a").alias("id")).agg(F.count("*").alias("n_known")), f"{folder}/known")
    a, b = (n_known.select(F.col("id").alias(end), F.struct("n_known", "id").alias(f"{end}_rank")) for end in "ab")
    ranked = pairs.join(a, "a").join(b, "b")
    out = written(ranked.select(F.least("a_rank", "b_rank").alias("low"), F.greatest("a_rank", "b_rank").alias("high")), f"{folder}/out")
    one, other = (out.select("low", F.col("high").alias(name)) for name in ("one", "other"))
    threes = one.join(other, "low").where("one < other").join(out.select(F.col("low").alias("one"), F.col("high").alias("other")), ["one", "other"])
    closed = threes.select(F.explode(F.array("low.id", "one.id", "other.id")).alias("id")).groupBy("id").agg(F.count("*").alias("n_pairs"))
    found = people(profiles, friendships).join(n_known, "id", "left").join(closed, "id", "left").na.fill(0, ["n_known", "n_pairs"])
    possible = F.col("n_known").cast("double") * (F.col("n_known") - 1) / 2
    return found.select("id", "n_known", "n_pairs", F.when(F.col("n_known") >= 2, F.col("n_pairs") / possible).alias("share"))
