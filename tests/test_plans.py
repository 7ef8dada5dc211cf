"""Physical plans and laws: pushdown, no Python or cartesian steps, partition-count independence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparisons import normalize, spark_rows
from linkstats.operators import activity, friends
from linkstats.plans import folder

PLAIN_JOBS = [
    "profiles_by_nationality", "profiles_per_country", "page_access_counts", "visit_stats", "repeat_visitors",
    "approx_visit_stats", "last_access", "inactive_users", "top_pages", "top_pages_with_profile",
    "top_profiles_with_counts", "page_accesses_per_country", "in_degree", "out_degree", "mean_friend_count",
    "union_interactions", "pair_visit_flags", "friend_counts", "friend_counts_text_order", "unvisited_friends",
    "above_average_people", "above_average_named", "above_reciprocal_named", "friend_visit_coverage",
    "person_activity_summary", "scan_profile_lines", "classify_lines_by_int_field", "validate_feed_lines",
]


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_or_cartesian_steps(spark, sf0001, capsys, name):
    plan = plan_of(getattr(folder, name)(spark, sf0001), capsys)
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad
    assert "BroadcastNestedLoopJoin" not in plan


def test_nationality_filter_reaches_the_scan(spark, sf0001, capsys):
    plan = plan_of(folder.profiles_by_nationality(spark, sf0001), capsys)
    assert "PushedFilters: [IsNotNull(nationality), EqualTo(nationality,British   )]" in plan
    assert "ReadSchema: struct<name:string,nationality:string,hobby:string>" in plan
    assert "Exchange" not in plan


def test_top_pages_uses_bounded_heap_and_broadcasts(spark, sf0001, capsys):
    plan = plan_of(folder.top_pages_with_profile(spark, sf0001), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_profiles_avoids_full_outer_join(spark, sf0001, capsys):
    plan = plan_of(folder.top_profiles_with_counts(spark, sf0001), capsys)
    assert "FullOuter" not in plan and "SortMergeJoin" not in plan


def test_counts_aggregate_map_side(spark, sf0001, capsys):
    plan = plan_of(folder.page_access_counts(spark, sf0001), capsys)
    assert "partial_count" in plan
    plan = plan_of(folder.last_access(spark, sf0001), capsys)
    assert "partial_max" in plan


def test_mean_is_a_scalar_subquery(spark, sf0001, capsys):
    plan = plan_of(folder.above_average_people(spark, sf0001), capsys)
    assert "Subquery" in plan


def test_degrees_sum_to_rows(spark, sf001):
    edges = folder.read_friendships(spark, sf001)
    n = edges.count()
    for op in (friends.in_degree, friends.out_degree):
        assert op(edges).agg(F.sum("n_friends")).first()[0] == n
    log = folder.read_access_log(spark, sf001)
    assert activity.page_access_counts(log).agg(F.sum("n_accesses")).first()[0] == log.count()
    people = folder.read_profiles(spark, sf001)
    assert folder.profiles_per_country(spark, sf001).agg(F.sum("n_profiles")).first()[0] == people.count()


def test_unvisited_equals_false_flags(spark, sf001):
    unvisited = folder.unvisited_friends(spark, sf001)
    flags = folder.pair_visit_flags(spark, sf001).where(~F.col("visited")).select("person_id", F.col("other_id").alias("friend_id"))
    edges = folder.read_friendships(spark, sf001).select("person_id", "friend_id").distinct()
    assert normalize(spark_rows(unvisited)) == normalize(spark_rows(flags.join(edges, ["person_id", "friend_id"], "left_semi")))
    coverage = folder.friend_visit_coverage(spark, sf001)
    assert coverage.agg(F.sum("n_unvisited")).first()[0] == unvisited.count()


def test_named_has_ids_of_people(spark, sf001):
    people = {r[0] for r in spark_rows(folder.above_average_people(spark, sf001))}
    named = {r[0] for r in spark_rows(folder.above_average_named(spark, sf001))}
    assert people == named and people


def test_trimmed_contains_exact(spark, sf001):
    exact = spark_rows(folder.profiles_by_nationality(spark, sf001))
    trimmed = spark_rows(folder.profiles_by_nationality_trimmed(spark, sf001))
    assert set(exact) <= set(trimmed)


@pytest.mark.parametrize("name", ["visit_stats", "unvisited_friends", "friend_counts", "top_profiles_with_counts"])
def test_same_result_with_any_partition_count(spark, sf001, name):
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(normalize(spark_rows(getattr(folder, name)(spark, sf001))))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in spark_rows(folder.visit_stats(spark, sf001))}
    approx = spark_rows(activity.approx_visit_stats(folder.read_access_log(spark, sf001)))
    assert len(approx) == len(exact)
    for who, n_accesses, estimate in approx:
        total, pages = exact[who]
        allowed = max(1, -(-pages * 5 // 100))
        assert n_accesses == total and estimate >= 1 and abs(estimate - pages) <= allowed


def test_salted_ranking_equals_plain_ranking(spark, sf001):
    log, people = folder.read_access_log(spark, sf001), folder.read_profiles(spark, sf001)
    plain = spark_rows(activity.top_pages_per_country(log, people, k=5, salt_buckets=1))
    salted = spark_rows(activity.top_pages_per_country(log, people, k=5, salt_buckets=64))
    assert normalize(plain) == normalize(salted)


def test_one_country_owning_most_pages(spark):
    from linkstats.sources.tables import ACCESS_LOG_SCHEMA, PROFILES_SCHEMA

    # Made-up skewed input: country 44 owns 200 of 203 pages.
    people = spark.createDataFrame(
        [(i, f"p{i}", "X", 44 if i < 200 else 1, "h") for i in range(203)], PROFILES_SCHEMA
    )
    log = spark.createDataFrame(
        [(str(n), 0, page, "1", 0) for n, page in enumerate(p for p in range(203) for _ in range(p % 7 + 1))],
        ACCESS_LOG_SCHEMA,
    )
    got = {(c, r): (p, n) for c, p, n, r in spark_rows(activity.top_pages_per_country(log, people, k=3))}
    assert got[(44, 1)] == (6, 7) and got[(44, 2)] == (13, 7) and got[(44, 3)] == (20, 7)
    assert got[(1, 1)] == (202, 7) and got[(1, 2)] == (201, 6)


@pytest.fixture
def large_table_planning(spark):
    """Plan as for inputs too large to broadcast: only explicit, bounded broadcasts remain."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def scans_of(plan: str, table: str) -> int:
    return sum(1 for line in plan.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line)


def simple_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_large_plans_scan_each_table_once(spark, sf0001, capsys, large_table_planning):
    plan = simple_plan(folder.person_activity_summary(spark, sf0001), capsys)
    assert scans_of(plan, "friendships") == 1 and scans_of(plan, "access_log") == 1
    assert plan.count("Exchange hashpartitioning") == 3


def test_large_plans_keep_pair_partitioning(spark, sf0001, capsys, large_table_planning):
    plan = simple_plan(folder.unvisited_friends(spark, sf0001), capsys)
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    plan = simple_plan(folder.friend_visit_coverage(spark, sf0001), capsys)
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan
    plan = simple_plan(folder.friend_counts(spark, sf0001), capsys)
    assert plan.count("Exchange hashpartitioning") == 2


def test_large_plans_rank_without_big_joins(spark, sf0001, capsys, large_table_planning):
    import re

    for name in ("top_pages_with_profile", "top_profiles_with_counts"):
        df = getattr(folder, name)(spark, sf0001)
        df.collect()
        final = simple_plan(df, capsys).split("== Initial Plan ==")[0]
        assert "FullOuter" not in final, name
        # The page counts are shuffled once and the ranked IDs reuse that shuffle.
        assert "ReusedExchange" in final and scans_of(final, "access_log") == 1, name
        # The only broadcast holds the k ranked IDs; it cuts the profiles down in
        # the scan's task, so the owner lookup shuffles only matching rows.
        assert final.count("BroadcastExchange") == 1 and "LeftSemi" in final, name
        assert len(re.findall(r"[-:] Exchange hashpartitioning", final)) == 3, name


@pytest.mark.parametrize("broadcast_limit", ["10485760", "-1"])
def test_repeated_owner_id_keeps_every_profile_row(spark, broadcast_limit):
    # Made-up tables: profile 7 appears 40 times, page 99 has no profile.
    profiles = spark.createDataFrame(
        [(7, f"name{i}", "French    ", 1, "chess") for i in range(40)]
        + [(i, f"p{i}", "Irish     ", 2, "golf") for i in range(1, 6)],
        "id BIGINT, name STRING, nationality STRING, country_code INT, hobby STRING",
    )
    pages = [7] * 10 + [99] * 3 + [1] * 3 + [2] * 2 + [3]
    access_log = spark.createDataFrame(
        [(str(i), 1000 + i, page, "1", i) for i, page in enumerate(pages)],
        "access_id STRING, by_who BIGINT, what_page BIGINT, access_type STRING, access_time BIGINT",
    )
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    try:
        got = spark_rows(activity.top_pages_with_profile(access_log, profiles, k=3))
        counted = spark_rows(activity.top_profiles_with_counts(access_log, profiles, k=3))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Brute force: top 3 pages by count, ties to the lower ID, then every matching profile row.
    counts = {page: pages.count(page) for page in set(pages)}
    top = sorted(counts, key=lambda page: (-counts[page], page))[:3]
    rows = [tuple(r) for r in profiles.collect()]
    expected = []
    for page in top:
        owners = [(r[1], r[2]) for r in rows if r[0] == page] or [(None, None)]
        expected += [(page, name, nationality) for name, nationality in owners]
    assert normalize(got) == normalize(expected)
    assert len(got) == 40 + 1 + 1
    assert normalize([r[:3] for r in counted]) == normalize(expected)
