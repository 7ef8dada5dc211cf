"""Friendship-graph analyses: degrees, the mean, names, and unvisited friends.

The graph is a directed edge list; edges are never mirrored and repeated or
twice-delivered rows count. All queries are one hop, so they are aggregates
and equi-joins, no graph library. Degrees are aggregated before any join, so
a person listed by a large share of all rows joins as one row. The global
mean is a scalar subquery: one tiny aggregate job whose single value feeds
the filter, with no cross join and nothing collected by hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.functions.columns import ratio, row_count

IN_DEGREE_SQL = """
SELECT friend_id AS id, count(*) AS n_friends FROM friendships GROUP BY friend_id
"""

OUT_DEGREE_SQL = """
SELECT person_id AS id, count(*) AS n_friends FROM friendships GROUP BY person_id
"""

MEAN_FRIEND_COUNT_SQL = """
SELECT n_edges, n_people, CAST(n_edges AS DOUBLE) / nullif(n_people, 0) AS mean_friends
FROM (SELECT count(*) AS n_edges FROM friendships), (SELECT count(*) AS n_people FROM profiles)
"""

UNION_INTERACTIONS_SQL = """
SELECT person_id, friend_id AS other_id, 'friendship' AS kind FROM friendships
UNION ALL
SELECT by_who, what_page, 'access' FROM access_log
"""

PAIR_VISIT_FLAGS_SQL = """
SELECT person_id, other_id, bool_or(kind = 'access') AS visited FROM (
  SELECT person_id, friend_id AS other_id, 'friendship' AS kind FROM friendships
  UNION ALL
  SELECT by_who, what_page, 'access' FROM access_log)
GROUP BY person_id, other_id
"""

FRIEND_COUNTS_SQL = """
SELECT coalesce(p.id, d.id) AS id, p.name, coalesce(d.n_friends, 0) AS n_friends
FROM profiles p
FULL JOIN (SELECT friend_id AS id, count(*) AS n_friends FROM friendships GROUP BY friend_id) d
  ON p.id = d.id
"""

FRIEND_COUNTS_TEXT_ORDER_SQL = FRIEND_COUNTS_SQL + "ORDER BY CAST(coalesce(p.id, d.id) AS VARCHAR)\n"

UNVISITED_FRIENDS_SQL = """
SELECT person_id, friend_id FROM friendships
EXCEPT
SELECT by_who, what_page FROM access_log
"""

ABOVE_AVERAGE_PEOPLE_SQL = """
SELECT person_id AS id, count(*) AS n_friends FROM friendships GROUP BY person_id
HAVING count(*) > (SELECT CAST(count(*) AS DOUBLE) FROM friendships)
                  / nullif((SELECT count(*) FROM profiles), 0)
"""

ABOVE_AVERAGE_NAMED_SQL = """
SELECT a.id, p.name, a.n_friends FROM (
  SELECT person_id AS id, count(*) AS n_friends FROM friendships GROUP BY person_id
  HAVING count(*) > (SELECT CAST(count(*) AS DOUBLE) FROM friendships)
                    / nullif((SELECT count(*) FROM profiles), 0)) a
LEFT JOIN profiles p ON p.id = a.id
"""

ABOVE_RECIPROCAL_NAMED_SQL = """
SELECT a.id, p.name, a.n_friends FROM (
  SELECT person_id AS id, count(*) AS n_friends FROM friendships GROUP BY person_id
  HAVING count(*) > (SELECT CAST(count(*) AS DOUBLE) FROM profiles)
                    / nullif((SELECT count(*) FROM friendships), 0)) a
LEFT JOIN profiles p ON p.id = a.id
"""

FRIEND_VISIT_COVERAGE_SQL = """
WITH pairs AS (SELECT DISTINCT person_id, friend_id FROM friendships),
visited AS (SELECT DISTINCT by_who, what_page FROM access_log)
SELECT person_id, count(*) AS n_friends,
       count(v.by_who) AS n_visited,
       count(*) - count(v.by_who) AS n_unvisited,
       CAST(count(v.by_who) AS DOUBLE) / count(*) AS share_visited
FROM pairs LEFT JOIN visited v ON v.by_who = pairs.person_id AND v.what_page = pairs.friend_id
GROUP BY person_id
"""


def in_degree(friendships: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per edge target (times each person is listed): ``id, n_friends``."""
    return friendships.groupBy(F.col("friend_id").alias("id")).agg(row_count(weight).alias("n_friends"))


def out_degree(friendships: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per edge source (friends each person lists): ``id, n_friends``."""
    return friendships.groupBy(F.col("person_id").alias("id")).agg(row_count(weight).alias("n_friends"))


def mean_friend_count(friendships: DataFrame, profiles: DataFrame, weight: str | None = None) -> DataFrame:
    """One row: friendship rows, profile rows and their ratio (null with no profiles).

    The divisor is every profile, so this is not the average of out-degrees.
    """
    n_edges = friendships.agg(row_count(weight).alias("n_edges"))
    n_people = profiles.agg(F.count(F.lit(1)).alias("n_people"))
    return n_edges.select(
        "n_edges",
        n_people.scalar().alias("n_people"),
    ).select("n_edges", "n_people", ratio("n_edges", "n_people").alias("mean_friends"))


def _mean_of(friendships: DataFrame, profiles: DataFrame, weight: str | None = None) -> Column:
    """The mean friend count as a scalar subquery."""
    return mean_friend_count(friendships, profiles, weight).select("mean_friends").scalar()


def union_interactions(friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Friendship and access rows in one ``person_id, other_id, kind`` shape, multiplicities kept."""
    edges = friendships.select("person_id", F.col("friend_id").alias("other_id"), F.lit("friendship").alias("kind"))
    visits = access_log.select(
        F.col("by_who").alias("person_id"), F.col("what_page").alias("other_id"), F.lit("access").alias("kind")
    )
    return edges.unionByName(visits)


def pair_flags(friendships: DataFrame, access_log: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each (person, other) pair seen in either table: is it a listed friendship, was it accessed.

    Friendship rows and access rows are tagged and unioned, then reduced by
    one partial + final aggregate on the pair: repeats collapse map-side,
    the only shuffle is on the pair (a hot person or page spreads over all
    their pairs), and no join is needed. Columns ``person_id, other_id,
    listed, visited``. With ``tasks`` the rows are first spread over so many tasks,
    each of which then holds only its share of the pairs.
    """
    edges = friendships.select(
        "person_id", F.col("friend_id").alias("other_id"), F.lit(True).alias("_listed"), F.lit(False).alias("_visited")
    )
    visits = access_log.select(
        F.col("by_who").alias("person_id"),
        F.col("what_page").alias("other_id"),
        F.lit(False).alias("_listed"),
        F.lit(True).alias("_visited"),
    )
    both = edges.unionByName(visits)
    if tasks:
        both = both.repartition(tasks, "person_id", "other_id")
    return (
        both.groupBy("person_id", "other_id")
        .agg(F.bool_or("_listed").alias("listed"), F.bool_or("_visited").alias("visited"))
    )


def pair_visit_flags(friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Each (person, other) pair seen in either table, with whether any access exists."""
    return pair_flags(friendships, access_log).select("person_id", "other_id", "visited")


def friend_counts(friendships: DataFrame, profiles: DataFrame, weight: str | None = None) -> DataFrame:
    """In-degree with names for every profile and every listed friend.

    A profile nobody lists gets 0; a listed friend without a profile gets a
    null name. The in-degree is aggregated first, so the full outer join is
    one-to-one on unique IDs.
    """
    degrees = in_degree(friendships, weight)
    people = profiles.select("id", "name")
    return people.join(degrees, "id", "full").select(
        "id", "name", F.coalesce("n_friends", F.lit(0)).cast("bigint").alias("n_friends")
    )


def friend_counts_text_order(friendships: DataFrame, profiles: DataFrame) -> DataFrame:
    """:func:`friend_counts` sorted by the ID's decimal text, bytewise (``10`` before ``2``)."""
    return friend_counts(friendships, profiles).orderBy(F.col("id").cast("string"))




def unvisited_friends(friendships: DataFrame, access_log: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct directed friendships whose friend's page the person never opened.

    The listed pairs of :func:`pair_flags` without any access: one aggregate
    on the pair instead of two de-duplications and an anti-join. ``tasks`` is that
    of :func:`pair_flags`.
    """
    flags = pair_flags(friendships, access_log, tasks)
    return flags.where(F.col("listed") & ~F.col("visited")).select("person_id", F.col("other_id").alias("friend_id"))


def above_average_people(friendships: DataFrame, profiles: DataFrame, weight: str | None = None) -> DataFrame:
    """People with strictly more listed friends than friendship rows per profile."""
    return out_degree(friendships, weight).where(F.col("n_friends") > _mean_of(friendships, profiles, weight))


def _named(people: DataFrame, profiles: DataFrame) -> DataFrame:
    names = profiles.select("id", "name")
    return people.join(names, "id", "left").select("id", "name", "n_friends")


def above_average_named(friendships: DataFrame, profiles: DataFrame, weight: str | None = None) -> DataFrame:
    """:func:`above_average_people` with the matching profile's name, or null."""
    return _named(above_average_people(friendships, profiles, weight), profiles)


def above_reciprocal_named(friendships: DataFrame, profiles: DataFrame, weight: str | None = None) -> DataFrame:
    """People with more listed friends than profiles per friendship row, with names.

    This is the reciprocal of the mean; when friendship rows outnumber
    profiles every person who lists anyone passes. Kept for compatibility
    with reports produced under that threshold.
    """
    mean = mean_friend_count(friendships, profiles, weight)
    threshold = mean.select(ratio("n_people", "n_edges")).scalar()
    return _named(out_degree(friendships, weight).where(F.col("n_friends") > threshold), profiles)


def friend_visit_coverage(friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Per person: distinct listed friends, how many of their pages were opened, and the share.

    The listed pairs of :func:`pair_flags`, counted per person with a partial
    aggregate: two shuffles in all, on the pair and then on the person.
    """
    listed = pair_flags(friendships, access_log).where(F.col("listed"))
    counts = listed.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_friends"),
        F.count(F.when(F.col("visited"), F.lit(1))).alias("n_visited"),
    )
    return counts.select(
        "person_id",
        "n_friends",
        "n_visited",
        (F.col("n_friends") - F.col("n_visited")).alias("n_unvisited"),
        (F.col("n_visited").cast("double") / F.col("n_friends").cast("double")).alias("share_visited"),
    )


MUTUAL_FRIENDSHIPS_SQL = """
SELECT least(person_id, friend_id) AS person_a, greatest(person_id, friend_id) AS person_b,
       count(*) FILTER (WHERE person_id < friend_id) AS n_a_lists_b,
       count(*) FILTER (WHERE person_id > friend_id) AS n_b_lists_a
FROM friendships WHERE person_id <> friend_id
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE person_id < friend_id) > 0 AND count(*) FILTER (WHERE person_id > friend_id) > 0
"""


def mutual_friendships(friendships: DataFrame) -> DataFrame:
    """Reciprocated friendships: unordered pairs where each person lists the other.

    One row per pair ``person_a < person_b`` with the rows in each direction
    (repeats count). Self-friendships are not pairs. Each row is keyed by its
    unordered pair and counted in one partial + final aggregate, so there is
    no self-join and a much-listed person spreads over all their pairs.
    """
    a = F.least("person_id", "friend_id")
    b = F.greatest("person_id", "friend_id")
    forward = (F.col("person_id") < F.col("friend_id")).cast("bigint")
    counted = (
        friendships.where(F.col("person_id") != F.col("friend_id"))
        .select(a.alias("person_a"), b.alias("person_b"), forward.alias("_forward"))
        .groupBy("person_a", "person_b")
        .agg(F.sum("_forward").alias("n_a_lists_b"), (F.count(F.lit(1)) - F.sum("_forward")).alias("n_b_lists_a"))
    )
    return counted.where((F.col("n_a_lists_b") > 0) & (F.col("n_b_lists_a") > 0))
