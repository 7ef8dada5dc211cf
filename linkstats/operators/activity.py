"""Access-log analyses: page counts, visitor statistics, idleness and top pages.

Every aggregate here is a partial + final hash aggregate, so a hot page or a
crawler that makes a large share of all accesses becomes one partial row per
map task before the shuffle, never a skewed reduce group. Top-k queries keep
a bounded heap per partition (``TakeOrderedAndProject``); only their k IDs
are broadcast to meet other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkstats.functions.columns import (
    DEFAULT_IDLE_DAYS,
    DEFAULT_NOW,
    SECONDS_PER_DAY,
    floored_last_time,
    idle_days,
    ratio,
    round_half_up_hundredths,
    row_count,
)

DEFAULT_TOP_K = 8

PAGE_ACCESS_COUNTS_SQL = """
SELECT what_page AS page_id, count(*) AS n_accesses FROM access_log GROUP BY what_page
"""

VISIT_STATS_SQL = """
SELECT by_who, count(*) AS n_accesses, count(DISTINCT what_page) AS n_pages
FROM access_log GROUP BY by_who
"""

REPEAT_VISITORS_SQL = """
SELECT * FROM (
  SELECT by_who, count(*) AS n_accesses, count(DISTINCT what_page) AS n_pages
  FROM access_log GROUP BY by_who)
WHERE n_accesses <> n_pages
"""

LAST_ACCESS_SQL = """
SELECT by_who, greatest(coalesce(max(access_time), 0), 0) AS last_time
FROM access_log GROUP BY by_who
"""

INACTIVE_USERS_SQL = """
SELECT by_who, floor(CAST(1000000 - last_time AS DOUBLE) / 60 / 60 / 24 * 100 + 0.5) / 100 AS days_since
FROM (SELECT by_who, greatest(coalesce(max(access_time), 0), 0) AS last_time
      FROM access_log GROUP BY by_who)
WHERE 1000000 - last_time >= 5 * 86400
"""

TOP_PAGES_SQL = """
SELECT what_page AS page_id, count(*) AS n_accesses FROM access_log
GROUP BY what_page ORDER BY n_accesses DESC, page_id LIMIT 8
"""

TOP_PAGES_WITH_PROFILE_SQL = """
SELECT t.page_id, p.name, p.nationality
FROM (SELECT what_page AS page_id, count(*) AS n_accesses FROM access_log
      GROUP BY what_page ORDER BY n_accesses DESC, page_id LIMIT 8) t
LEFT JOIN profiles p ON p.id = t.page_id
"""

TOP_PROFILES_WITH_COUNTS_SQL = """
SELECT coalesce(c.page_id, p.id) AS page_id, p.name, p.nationality,
       coalesce(c.n_accesses, 0) AS n_accesses
FROM (SELECT what_page AS page_id, count(*) AS n_accesses FROM access_log GROUP BY what_page) c
FULL JOIN profiles p ON p.id = c.page_id
ORDER BY 4 DESC, 1 LIMIT 8
"""

PAGE_ACCESSES_PER_COUNTRY_SQL = """
SELECT p.country_code, count(*) AS n_pages, sum(c.n_accesses) AS n_accesses
FROM (SELECT what_page, count(*) AS n_accesses FROM access_log GROUP BY what_page) c
JOIN profiles p ON p.id = c.what_page
GROUP BY p.country_code
"""


def page_access_counts(access_log: DataFrame, weight: str | None = None) -> DataFrame:
    """Accesses per page, every row counted: ``page_id, n_accesses``.

    ``weight`` names a column of row multiplicities when the log has been
    pre-aggregated (see :func:`linkstats.functions.row_count`).
    """
    return access_log.groupBy(F.col("what_page").alias("page_id")).agg(row_count(weight).alias("n_accesses"))


def visit_stats(access_log: DataFrame, weight: str | None = None, unique_pairs: bool = False) -> DataFrame:
    """Per visitor, total accesses and the exact number of distinct pages.

    Spark plans the distinct count as two partial aggregates: first per
    (visitor, page), then per visitor, so no visitor's pages are ever held
    together in memory. ``unique_pairs`` declares that each (visitor, page)
    occurs once (a pre-aggregated log), so pages are simply counted.
    """
    pages = F.count(F.lit(1)) if unique_pairs else F.count_distinct("what_page")
    return access_log.groupBy("by_who").agg(row_count(weight).alias("n_accesses"), pages.alias("n_pages"))


def repeat_visitors(access_log: DataFrame, weight: str | None = None, unique_pairs: bool = False) -> DataFrame:
    """Visitors who opened at least one page more than once (self-visits count)."""
    return visit_stats(access_log, weight, unique_pairs).where(F.col("n_accesses") != F.col("n_pages"))


def approx_visit_stats(access_log: DataFrame, precision: int = 14) -> DataFrame:
    """Per visitor, exact access totals and a distinct-page estimate within 5% (at least 1).

    Each visitor's pages go into one small sketch per map task, which grows with
    the pages it has seen up to ``2 ** precision`` registers; pages are never
    shuffled. :func:`visit_stats` gives the exact count.
    """
    pages = F.hll_sketch_estimate(F.hll_sketch_agg("what_page", F.lit(precision)))
    return access_log.groupBy("by_who").agg(F.count(F.lit(1)).alias("n_accesses"), F.greatest(pages, F.lit(1)).cast("bigint").alias("n_pages_approx"))


def last_access(access_log: DataFrame) -> DataFrame:
    """Latest access time per visitor, floored at 0; all-null times give 0."""
    return access_log.groupBy("by_who").agg(floored_last_time(F.max("access_time")).alias("last_time"))


def idle_filter(last: DataFrame, now: int = DEFAULT_NOW, days: int = DEFAULT_IDLE_DAYS) -> DataFrame:
    """Rows of a ``by_who, last_time`` table idle for ``days`` or more before ``now``."""
    return last.where((F.lit(now) - F.col("last_time")) >= F.lit(days * SECONDS_PER_DAY)).select(
        "by_who", round_half_up_hundredths(idle_days(now, F.col("last_time"))).alias("days_since")
    )


def inactive_users(access_log: DataFrame, now: int = DEFAULT_NOW, days: int = DEFAULT_IDLE_DAYS) -> DataFrame:
    """Visitors whose last access is at least ``days`` days before ``now`` (inclusive).

    ``now`` is a parameter, never the wall clock; times after ``now`` never
    qualify. ``days_since`` is rounded to hundredths after scaling.
    """
    return idle_filter(last_access(access_log), now, days)


def top_pages(access_log: DataFrame, k: int = DEFAULT_TOP_K, weight: str | None = None) -> DataFrame:
    """The ``k`` most accessed pages; ties go to the lower page ID, never expanded."""
    return page_access_counts(access_log, weight).orderBy(F.desc("n_accesses"), F.asc("page_id")).limit(k)


def owners_of(profiles: DataFrame, ids: DataFrame, id_col: str = "page_id") -> DataFrame:
    """The profiles whose ``id`` is among a small ``ids`` table, via a broadcast semi-join.

    ``ids`` must be bounded (a top-k result); only its IDs are broadcast. The
    output keeps every matching profile row, so it has at most as many rows
    as ``ids`` when profile IDs are unique, and more when an ID repeats.
    """
    keys = F.broadcast(ids.select(F.col(id_col).alias("_owner_id")))
    return profiles.join(keys, profiles["id"] == keys["_owner_id"], "left_semi")


def top_pages_with_profile(
    access_log: DataFrame, profiles: DataFrame, k: int = DEFAULT_TOP_K, weight: str | None = None
) -> DataFrame:
    """The top ``k`` pages with their owner's name and nationality; the count is dropped.

    The ranking runs first. The owners are cut out of ``profiles`` with a
    broadcast semi-join against the ``k`` page IDs, so only matching rows
    leave the scan, and meet the pages in a left join, so a page with no
    profile keeps null fields. Adaptive execution broadcasts the owners when
    their measured size allows (at most ``k`` rows with unique profile IDs);
    a profile ID repeated very often makes it a shuffle join of those rows.
    """
    top = top_pages(access_log, k, weight)
    owners = owners_of(profiles, top).select(F.col("id").alias("owner_id"), "name", "nationality")
    return top.join(owners, F.col("page_id") == F.col("owner_id"), "left").select("page_id", "name", "nationality")


def top_profiles_with_counts(
    access_log: DataFrame,
    profiles: DataFrame,
    k: int = DEFAULT_TOP_K,
    weight: str | None = None,
    with_owner_flag: bool = False,
) -> DataFrame:
    """Top ``k`` IDs by accesses when every accessed page and every profile competes.

    Unvisited profiles compete with 0 and rank after every accessed page, by
    ID, so an unvisited winner has fewer than ``k`` accessed pages and fewer
    than ``k`` unvisited profiles below it: it is among the ``2k`` lowest
    profile IDs. Those IDs join the access rows with weight 0, and a single
    partial + final aggregate counts every accessed page and every such ID
    with its true count; the top ``k`` of that is the answer. This replaces a
    full outer join of all counts with all profiles by one extra scan of the
    profile IDs with a bounded heap.
    """
    visits = access_log.select(
        F.col("what_page").alias("page_id"),
        (F.col(weight) if weight else F.lit(1)).cast("bigint").alias("_w"),
    )
    low_ids = (
        profiles.select(F.col("id").alias("page_id"))
        .orderBy("page_id")
        .limit(2 * k)
        .select("page_id", F.lit(0).cast("bigint").alias("_w"))
    )
    ranked = (
        visits.unionByName(low_ids)
        .groupBy("page_id")
        .agg(F.sum("_w").cast("bigint").alias("n_accesses"))
        .orderBy(F.desc("n_accesses"), F.asc("page_id"))
        .limit(k)
    )
    owners = owners_of(profiles, ranked).select(F.col("id").alias("owner_id"), "name", "nationality")
    flag = [F.col("owner_id").isNotNull().alias("has_profile")] if with_owner_flag else []
    return ranked.join(owners, F.col("page_id") == F.col("owner_id"), "left").select(
        "page_id", "name", "nationality", "n_accesses", *flag
    )


def page_accesses_per_country(access_log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Accesses received by pages, summed per owner's country code.

    Accesses are counted per page before the join, so a hot page joins as one
    row; pages without a profile drop out in the inner join.
    """
    counts = page_access_counts(access_log)
    owners = profiles.select(F.col("id").alias("page_id"), "country_code")
    return (
        counts.join(owners, "page_id", "inner")
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("n_pages"), F.sum("n_accesses").cast("bigint").alias("n_accesses"))
    )


TOP_PAGES_PER_COUNTRY_SQL = """
SELECT country_code, page_id, n_accesses, rank FROM (
  SELECT p.country_code, c.page_id, c.n_accesses,
         row_number() OVER (PARTITION BY p.country_code ORDER BY c.n_accesses DESC, c.page_id) AS rank
  FROM (SELECT what_page AS page_id, count(*) AS n_accesses FROM access_log GROUP BY what_page) c
  JOIN profiles p ON p.id = c.page_id)
WHERE rank <= 3
"""


def top_pages_per_country(access_log: DataFrame, profiles: DataFrame, k: int = 3, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` most accessed pages within each owner's country code, with their rank.

    Pages without a profile have no country and are left out; a null code is
    its own group. Ties go to the lower page ID. Page counts are aggregated
    first, then ranked in two steps so that a country owning a large share of
    all pages never becomes one window partition: pages are spread over
    ``salt_buckets`` buckets by a hash of the page ID, the top ``k`` of each
    (country, bucket) is kept, and the final ranking per country sees at most
    ``k * salt_buckets`` rows. The result is the same as one ranking per
    country.
    """
    counts = page_access_counts(access_log).join(
        profiles.select(F.col("id").alias("page_id"), "country_code"), "page_id", "inner"
    )
    order = [F.desc("n_accesses"), F.asc("page_id")]
    bucket = F.pmod(F.xxhash64("page_id"), F.lit(salt_buckets))
    local = Window.partitionBy("country_code", "_bucket").orderBy(*order)
    short_list = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
    )
    overall = Window.partitionBy("country_code").orderBy(*order)
    return (
        short_list.withColumn("rank", F.row_number().over(overall))
        .where(F.col("rank") <= k)
        .select("country_code", "page_id", "n_accesses", F.col("rank").cast("bigint").alias("rank"))
    )


VISITOR_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT by_who, greatest(access_time, 0) // 86400 AS day FROM access_log WHERE access_time IS NOT NULL),
firsts AS (SELECT by_who, min(day) AS first_day FROM days GROUP BY by_who),
cohorts AS (SELECT first_day, count(*) AS n_cohort FROM firsts GROUP BY first_day)
SELECT first_day, day - first_day AS days_after, count(*) AS n_visitors, n_cohort, CAST(count(*) AS DOUBLE) / n_cohort AS share
FROM days JOIN firsts USING (by_who) JOIN cohorts USING (first_day)
GROUP BY first_day, day, n_cohort
"""


def visitor_retention(access_log: DataFrame) -> DataFrame:
    """How many visitors who first came on a day return each later day: ``first_day, days_after, n_visitors, n_cohort, share``.

    Days are counted from time 0, to which earlier times belong; rows without
    a time are left out. The log is first reduced to one row per visitor and
    day, so no visitor has more rows than the log has days.
    """
    day = F.expr(f"greatest(access_time, 0) div {SECONDS_PER_DAY}")
    days = access_log.where("access_time IS NOT NULL").select("by_who", day.alias("day")).distinct()
    first_day = F.min("day").over(Window.partitionBy("by_who"))
    counted = (
        days.withColumn("first_day", first_day)
        .groupBy("first_day", (F.col("day") - F.col("first_day")).alias("days_after"))
        .agg(F.count(F.lit(1)).alias("n_visitors"))
    )
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("n_visitors"))).over(Window.partitionBy("first_day"))
    return counted.withColumn("n_cohort", cohort).withColumn("share", ratio("n_visitors", "n_cohort"))
