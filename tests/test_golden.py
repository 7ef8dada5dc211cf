"""Operators and reports on the hand-made inputs, against hand-derived results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from comparisons import normalize, spark_rows
from fixtures import ACCESS_LINES, FRIENDSHIP_LINES, PROFILE_LINES, write_lines
from linkstats.operators import activity, friends, profiles as profile_ops
from linkstats.plans import reports
from linkstats.sources import tables


@pytest.fixture(scope="module")
def golden_dir():
    folder = tempfile.mkdtemp(prefix="linkstats-golden-")
    return {
        "profiles": write_lines(folder, "profiles", PROFILE_LINES),
        "friendships": write_lines(folder, "friendships", FRIENDSHIP_LINES),
        "access_log": write_lines(folder, "access_log", ACCESS_LINES),
        "root": folder,
    }


@pytest.fixture(scope="module")
def golden(spark, golden_dir):
    return {
        "profiles": tables.scan_profiles(spark, golden_dir["profiles"]),
        "friendships": tables.scan_friendships(spark, golden_dir["friendships"]),
        "access_log": tables.scan_access_log(spark, golden_dir["access_log"]),
    }


def rows(df):
    return normalize(spark_rows(df))


def test_nationality_exact(golden):
    got = rows(profile_ops.profiles_by_nationality(golden["profiles"]))
    assert got == normalize([("British   ", "Ada", "Chess"), ("British   ", "Cy", "Baking")])


def test_nationality_trimmed_includes_unpadded(golden):
    got = rows(profile_ops.profiles_by_nationality_trimmed(golden["profiles"]))
    assert ("British", "Dee", "Golf") in got and len(got) == 3


def test_country_counts(golden):
    assert rows(profile_ops.profiles_per_country(golden["profiles"])) == [(33, 2), (44, 3), (49, 1)]


def test_page_counts(golden):
    assert rows(activity.page_access_counts(golden["access_log"])) == [(1, 2), (2, 2), (3, 2), (5, 1), (9, 4)]


def test_degrees(golden):
    assert rows(friends.in_degree(golden["friendships"])) == [(1, 4), (2, 3), (3, 3), (4, 1), (9, 1)]
    assert rows(friends.out_degree(golden["friendships"])) == [(1, 4), (2, 2), (3, 3), (4, 1), (8, 2)]


def test_visit_stats_and_repeats(golden):
    assert rows(activity.visit_stats(golden["access_log"])) == [(1, 3, 2), (2, 2, 2), (3, 3, 2), (4, 1, 1), (5, 2, 2)]
    assert rows(activity.repeat_visitors(golden["access_log"])) == [(1, 3, 2), (3, 3, 2)]


def test_last_access_and_idle(golden):
    assert rows(activity.last_access(golden["access_log"])) == [
        (1, 900000), (2, 568000), (3, 568001), (4, 566704), (5, 0)
    ]
    assert rows(activity.inactive_users(golden["access_log"])) == [(2, 5.0), (4, 5.01), (5, 11.57)]


def test_mean(golden):
    assert rows(friends.mean_friend_count(golden["friendships"], golden["profiles"])) == [(12, 6, 2.0)]


def test_top_k(golden):
    log, people = golden["access_log"], golden["profiles"]
    assert spark_rows(activity.top_pages(log, 3)) == [(9, 4), (1, 2), (2, 2)]
    assert rows(activity.top_pages_with_profile(log, people, 3)) == normalize(
        [(9, None, None), (1, "Ada", "British   "), (2, "Ben", "French    ")]
    )
    assert rows(activity.top_profiles_with_counts(log, people, 3)) == normalize(
        [(9, None, None, 4), (1, "Ada", "British   ", 2), (2, "Ben", "French    ", 2)]
    )
    assert len(spark_rows(activity.top_pages_with_profile(log, people, 8))) == 5
    assert len(spark_rows(activity.top_profiles_with_counts(log, people, 8))) == 7


def test_friend_counts_both_outer_sides(golden):
    got = rows(friends.friend_counts(golden["friendships"], golden["profiles"]))
    assert got == normalize(
        [(1, "Ada", 4), (2, "Ben", 3), (3, "Cy", 3), (4, "Dee", 1), (5, "Eli", 0), (6, "Ben", 0), (9, None, 1)]
    )


def test_unvisited_and_flags(golden):
    edges, log = golden["friendships"], golden["access_log"]
    want = [(1, 3), (1, 4), (2, 3), (3, 1), (3, 2), (4, 1), (8, 1), (8, 2)]
    assert rows(friends.unvisited_friends(edges, log)) == want
    flags = spark_rows(friends.pair_visit_flags(edges, log))
    assert len(flags) == 17
    assert normalize([(p, o) for p, o, v in flags if not v]) == want
    assert len(spark_rows(friends.union_interactions(edges, log))) == 23


def test_above_average(golden):
    edges, people = golden["friendships"], golden["profiles"]
    assert rows(friends.above_average_people(edges, people)) == [(1, 4), (3, 3)]
    assert rows(friends.above_average_named(edges, people)) == normalize([(1, "Ada", 4), (3, "Cy", 3)])
    assert rows(friends.above_reciprocal_named(edges, people)) == normalize(
        [(1, "Ada", 4), (2, "Ben", 2), (3, "Cy", 3), (4, "Dee", 1), (8, None, 2)]
    )


def test_extra_edge_for_person_without_profile(spark, golden):
    extra = spark.createDataFrame([("13", 8, 3, "online")], golden["friendships"].schema)
    edges = golden["friendships"].unionByName(extra)
    assert (8, None, 3) in rows(friends.above_average_named(edges, golden["profiles"]))


def test_empty_profiles_give_no_one_above_average(golden):
    empty = golden["profiles"].limit(0)
    assert rows(friends.mean_friend_count(golden["friendships"], empty)) == [(12, 0, None)]
    assert rows(friends.above_average_people(golden["friendships"], empty)) == []
    assert rows(friends.above_average_named(golden["friendships"], empty)) == []


def test_empty_access_log(golden):
    empty = golden["access_log"].limit(0)
    distinct_edges = {(r[1], r[2]) for r in spark_rows(golden["friendships"])}
    assert set(spark_rows(friends.unvisited_friends(golden["friendships"], empty))) == distinct_edges
    assert spark_rows(activity.top_pages_with_profile(empty, golden["profiles"], 3)) == []
    assert rows(activity.top_profiles_with_counts(empty, golden["profiles"], 3)) == normalize(
        [(1, "Ada", "British   ", 0), (2, "Ben", "French    ", 0), (3, "Cy", "British   ", 0)]
    )


def test_page_zero_and_large_ids(spark, golden):
    schema_e, schema_a = golden["friendships"].schema, golden["access_log"].schema
    edges = spark.createDataFrame([("1", 7, 1000001, "x"), ("2", 7, 5, "x")], schema_e)
    log = spark.createDataFrame([("1", 7, 0, "1", 10), ("2", 7, 5, "1", 10)], schema_a)
    assert spark_rows(friends.unvisited_friends(edges, log)) == [(7, 1000001)]


def test_text_order(spark, golden):
    people = spark.createDataFrame([(2, "Two", "X", 1, "h"), (10, "Ten", "X", 1, "h")], golden["profiles"].schema)
    got = spark_rows(friends.friend_counts_text_order(golden["friendships"].limit(0), people))
    assert [r[0] for r in got] == [10, 2]


REPORT_LINES = {
    "british_users": ["British   \tAda, Chess", "British   \tCy, Baking"],
    "top_pages": ["9\t from ", "1\tAda from British   ", "2\tBen from French    ", "3\tCy from British   ",
                  "5\tEli from German    "],
    "top_profiles": ["9\t has 4 accesses", "1\tAda from British    has 2 accesses",
                     "2\tBen from French     has 2 accesses", "3\tCy from British    has 2 accesses",
                     "5\tEli from German     has 1 accesses", "4\tDee from British has 0 accesses",
                     "6\tBen from French     has 0 accesses"],
    "country_counts": ["33\t2", "44\t3", "49\t1"],
    "friend_counts": ["Ada\thas 4 friends", "Ben\thas 3 friends", "Cy\thas 3 friends", "Dee\thas 1 friends",
                      "Eli\thas 0 friends", "Ben\thas 0 friends", "\thas 1 friends"],
    "repeat_visitors": ["1\t3, 2", "3\t3, 2"],
    "unvisited_friends": ["1\t3", "1\t4", "2\t3", "3\t1", "3\t2", "4\t1", "8\t1", "8\t2"],
    "inactive_users": ["2\t5.0 days since last access.", "4\t5.01 days since last access.",
                       "5\t11.57 days since last access."],
    "above_average": ["1\tis famous and happy with 4 friends", "3\tis famous and happy with 3 friends"],
    "above_average_named": ["Ada\t4", "Cy\t3"],
    "above_reciprocal_named": ["Ada\t4", "Ben\t2", "Cy\t3", "Dee\t1", "\t2"],
}


def read_written_lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


@pytest.mark.parametrize("report", sorted(REPORT_LINES))
def test_report_files_from_csv(spark, golden_dir, report):
    out = os.path.join(golden_dir["root"], f"out-{report}")
    inputs = {k: golden_dir[k] for k in ("profiles", "friendships", "access_log")}
    returned = reports.run_report(spark, report, out, inputs, fmt="csv")
    written = read_written_lines(out)
    assert sorted(written) == sorted(REPORT_LINES[report])
    assert sorted(f"{k}\t{v}" for k, v in spark_rows(returned)) == sorted(written)
    if report == "country_counts":
        assert written == REPORT_LINES[report]
    with pytest.raises(AnalysisException):
        reports.run_report(spark, report, out, inputs, fmt="csv")


def test_all_task_reports(spark, golden_dir):
    out = os.path.join(golden_dir["root"], "all-tasks")
    inputs = {k: golden_dir[k] for k in ("profiles", "friendships", "access_log")}
    got = spark_rows(reports.all_task_reports(spark, out, inputs, fmt="csv"))
    for task, report in reports.TASK_REPORTS.items():
        lines = sorted(f"{k}\t{v}" for t, k, v in got if t == task)
        assert lines == sorted(REPORT_LINES[report]), task
        assert sorted(read_written_lines(os.path.join(out, f"task={task}"))) == lines
    with pytest.raises(AnalysisException):
        reports.all_task_reports(spark, out, inputs, fmt="csv")


def test_country_report_puts_null_code_first(spark, golden):
    extra = spark.createDataFrame([(7, "Fay", "Dutch     ", None, "Chess")], golden["profiles"].schema)
    people = golden["profiles"].unionByName(extra)
    lines = spark_rows(reports.country_counts_lines(people))
    assert lines[0] == ("", "1") and [k for k, _ in lines[1:]] == ["33", "44", "49"]


def test_weighted_inputs_give_same_counts(golden):
    log = golden["access_log"]
    pairs = log.groupBy("by_who", "what_page").agg(F.count(F.lit(1)).alias("n"), F.max("access_time").alias("access_time"))
    assert rows(activity.page_access_counts(pairs, "n")) == rows(activity.page_access_counts(log))
    assert rows(activity.visit_stats(pairs, "n")) == rows(activity.visit_stats(log))


def test_ordered_report_as_text(spark, golden, golden_dir):
    counts = friends.friend_counts(golden["friendships"], golden["profiles"])
    extra = spark.createDataFrame([(10, "Ten", 0)], counts.schema)
    ordered = reports.ordered_report(counts.unionByName(extra), "id", as_text=True)
    out = os.path.join(golden_dir["root"], "ordered")
    reports.write_report(ordered.select(F.col("id").alias("key"), F.col("n_friends").alias("value")), out)
    keys = [line.split("\t")[0] for line in read_written_lines(out)]
    assert keys == ["1", "10", "2", "3", "4", "5", "6", "9"]
    numeric = spark_rows(reports.ordered_report(counts.unionByName(extra), "id"))
    assert [r[0] for r in numeric] == [1, 2, 3, 4, 5, 6, 9, 10]


def test_mixed_records_from_files(spark, golden_dir):
    mixed = tables.scan_mixed_records(spark, [golden_dir["friendships"], golden_dir["access_log"]], rule="int_field")
    kinds = sorted(r[0] for r in spark_rows(mixed))
    assert kinds.count("access") == 11 and kinds.count("friendship") == 12
    folder = os.path.join(golden_dir["root"], "counts-out")
    degrees = friends.in_degree(tables.scan_friendships(spark, golden_dir["friendships"]))
    reports.write_report(degrees.select(F.col("id").alias("key"), F.col("n_friends").alias("value")), folder)
    by_delim = spark_rows(tables.scan_mixed_records(spark, [golden_dir["profiles"], folder], rule="delimiter"))
    assert sorted(k for k, _, _ in by_delim) == ["count"] * 5 + ["profile"] * 6
    assert spark_rows(tables.scan_key_value(spark, folder)) and all(
        v.isdigit() for _, v in spark_rows(tables.scan_key_value(spark, folder))
    )


def test_write_report_renders_a_layout(spark, golden, golden_dir):
    out = os.path.join(golden_dir["root"], "layout-g")
    reports.write_report(activity.inactive_users(golden["access_log"]), out, layout="inactive_users")
    assert sorted(read_written_lines(out)) == sorted(REPORT_LINES["inactive_users"])
    out = os.path.join(golden_dir["root"], "layout-b")
    reports.write_report(activity.top_profiles_with_counts(golden["access_log"], golden["profiles"]), out, layout="top_profiles")
    assert sorted(read_written_lines(out)) == sorted(REPORT_LINES["top_profiles"])


def test_command_line_report(spark, golden_dir):
    from linkstats.__main__ import main

    out = os.path.join(golden_dir["root"], "cli-g")
    main(["report", "inactive_users", "--access-log", golden_dir["access_log"], "--format", "csv", "--out", out])
    assert sorted(read_written_lines(out)) == sorted(REPORT_LINES["inactive_users"])
    with pytest.raises(SystemExit):
        main(["report", "top_pages", "--access-log", golden_dir["access_log"], "--format", "csv", "--out", out + "x"])


def test_command_line_all_tasks_and_ingest(spark, golden_dir, sf0001):
    from linkstats.__main__ import main
    from linkstats.plans import feed

    out = os.path.join(golden_dir["root"], "cli-all")
    args = ["all-tasks", "--format", "csv", "--out", out]
    for kind in ("profiles", "friendships", "access_log"):
        args += [f"--{kind.replace('_', '-')}", golden_dir[kind]]
    main(args)
    assert sorted(read_written_lines(os.path.join(out, "task=g"))) == sorted(REPORT_LINES["inactive_users"])
    loaded = os.path.join(golden_dir["root"], "cli-ingest")
    main(["ingest", "--feed", os.path.join(sf0001, "feed_lines.parquet"), "--out", loaded])
    assert feed.ingested_table(spark, loaded, "profiles").count() > 0
