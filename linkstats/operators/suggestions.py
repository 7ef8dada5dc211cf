"""New friends to suggest: the friends of a person's friends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates are counted in tasks of about this many.
CANDIDATES_PER_TASK = 1 << 20

FRIEND_SUGGESTIONS_SQL = """
WITH links AS (SELECT DISTINCT person_id, friend_id FROM friendships),
found AS (SELECT a.person_id, b.friend_id AS suggested_id, count(*) AS n_via
          FROM links a JOIN links b ON b.person_id = a.friend_id
          WHERE a.person_id <> b.friend_id
          GROUP BY ALL)
SELECT f.person_id, f.suggested_id, p.name, f.n_via,
       row_number() OVER (PARTITION BY f.person_id ORDER BY f.n_via DESC, f.suggested_id) AS position
FROM found f JOIN profiles p ON p.id = f.suggested_id
ANTI JOIN links l ON l.person_id = f.person_id AND l.friend_id = f.suggested_id
QUALIFY position <= 8
"""


def _tasks_for_candidates(friendships: DataFrame) -> int:
    """How many tasks to count the candidates in: through each person come as many as list them times as many as they list."""
    listers = friendships.groupBy(F.col("friend_id").alias("via")).agg(F.count("*").cast("double").alias("listers"))
    listed = friendships.groupBy(F.col("person_id").alias("via")).agg(F.count("*").alias("listed"))
    candidates = listers.join(listed, "via").agg(F.sum(F.col("listers") * F.col("listed"))).first()[0] or 0
    return max(int(friendships.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(candidates // CANDIDATES_PER_TASK))


def friend_suggestions(friendships: DataFrame, profiles: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` people with a profile whom most of a person's listed friends list, but the person does not.

    Returns ``person_id, suggested_id, name, n_via, position``; ties go to the
    lower ID. Repeated listings count once.

    The listings meet each other on the person between, where adaptive
    execution splits a popular one. The person's own listings go through the
    same aggregate as the candidates and strike those out, which saves an
    anti-join over all candidates. Names are joined to the chosen rows only.
    Candidates far outnumber listings, so they are spread over tasks by their own
    number before they are counted.
    """
    links = friendships.select("person_id", "friend_id").distinct()
    with_profile = links.join(profiles.select(F.col("id").alias("friend_id")), "friend_id", "left_semi")
    onward = with_profile.select(F.col("person_id").alias("via"), F.col("friend_id").alias("suggested_id"))
    candidates = (
        links.withColumnRenamed("friend_id", "via")
        .join(onward, "via")
        .where("person_id <> suggested_id")
        .select("person_id", "suggested_id", F.lit(1).alias("n"), F.lit(False).alias("listed"))
    )
    listed = links.select("person_id", F.col("friend_id").alias("suggested_id"), F.lit(0).alias("n"), F.lit(True).alias("listed"))
    counted = (
        candidates.unionByName(listed)
        .repartition(_tasks_for_candidates(friendships), "person_id", "suggested_id")
        .groupBy("person_id", "suggested_id")
        .agg(F.sum("n").alias("n_via"), F.bool_or("listed").alias("listed"))
        .where("NOT listed")
    )
    best_first = Window.partitionBy("person_id").orderBy(F.desc("n_via"), "suggested_id")
    chosen = counted.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= k)
    names = profiles.select(F.col("id").alias("suggested_id"), "name")
    return chosen.join(names, "suggested_id").select("person_id", "suggested_id", "name", "n_via", "position")
