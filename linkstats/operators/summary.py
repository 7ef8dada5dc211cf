"""One row per profile combining its friendship and access activity.

All six metrics come from one aggregate keyed by ID over rows that each
friendship and each (visitor, page) pair contribute for every ID they
concern, so each input is scanned once and the profiles meet the metrics in
a single join, however many metrics there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.functions.columns import floored_last_time

PERSON_ACTIVITY_SUMMARY_SQL = """
SELECT p.id, p.name,
       coalesce(o.n, 0) AS n_listed,
       coalesce(i.n, 0) AS n_listed_by,
       coalesce(a.n_accesses, 0) AS n_accesses,
       coalesce(a.n_pages, 0) AS n_pages,
       coalesce(v.n, 0) AS n_views,
       a.last_time
FROM profiles p
LEFT JOIN (SELECT person_id AS id, count(*) AS n FROM friendships GROUP BY 1) o ON o.id = p.id
LEFT JOIN (SELECT friend_id AS id, count(*) AS n FROM friendships GROUP BY 1) i ON i.id = p.id
LEFT JOIN (SELECT by_who AS id, count(*) AS n_accesses, count(DISTINCT what_page) AS n_pages,
                  greatest(coalesce(max(access_time), 0), 0) AS last_time
           FROM access_log GROUP BY 1) a ON a.id = p.id
LEFT JOIN (SELECT what_page AS id, count(*) AS n FROM access_log GROUP BY 1) v ON v.id = p.id
"""


def person_activity_summary(profiles: DataFrame, friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Per profile: friends listed, times listed, accesses, distinct pages, views, last access.

    Counts are 0 when there are none; ``last_time`` (floored at 0) is null for
    a person with no access rows. IDs without a profile get no row.

    Each table is scanned once. The access log is first reduced to one row
    per (visitor, page) with its row count and latest time, which makes the
    distinct page count a plain count. Every friendship row and every
    (visitor, page) row then yields one row per ID it concerns (the person
    and the friend; the visitor and the page), and a single partial + final
    aggregate by ID produces all six metrics, which meet the profiles in one
    join on ``id``.
    """
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    no_time = F.lit(None).cast("bigint")

    def role(id_col, listed, listed_by, accesses, pages, views, time):
        return F.struct(
            id_col.alias("id"),
            listed.alias("n_listed"),
            listed_by.alias("n_listed_by"),
            accesses.alias("n_accesses"),
            pages.alias("n_pages"),
            views.alias("n_views"),
            time.alias("max_time"),
        )

    edge_roles = friendships.select(
        F.inline(
            F.array(
                role(F.col("person_id"), one, zero, zero, zero, zero, no_time),
                role(F.col("friend_id"), zero, one, zero, zero, zero, no_time),
            )
        )
    )
    pairs = access_log.groupBy("by_who", "what_page").agg(
        F.count(F.lit(1)).alias("n"), F.max("access_time").alias("t")
    )
    visit_roles = pairs.select(
        F.inline(
            F.array(
                role(F.col("by_who"), zero, zero, F.col("n"), one, zero, F.col("t")),
                role(F.col("what_page"), zero, zero, zero, zero, F.col("n"), no_time),
            )
        )
    )
    metrics = (
        edge_roles.unionByName(visit_roles)
        .groupBy("id")
        .agg(
            F.sum("n_listed").alias("n_listed"),
            F.sum("n_listed_by").alias("n_listed_by"),
            F.sum("n_accesses").alias("n_accesses"),
            F.sum("n_pages").alias("n_pages"),
            F.sum("n_views").alias("n_views"),
            F.max("max_time").alias("max_time"),
        )
    )
    joined = profiles.select("id", "name").join(metrics, "id", "left")
    return joined.select(
        "id",
        "name",
        *[F.coalesce(c, zero).alias(c) for c in ("n_listed", "n_listed_by", "n_accesses", "n_pages", "n_views")],
        F.when(F.col("n_accesses") > 0, floored_last_time(F.col("max_time"))).alias("last_time"),
    )
