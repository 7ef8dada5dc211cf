"""Feed jobs: ingest and its rerun, quarantines, and task d chained through a text file."""

from __future__ import annotations

from pyspark.sql import functions as F

from comparisons import normalize, spark_rows
from linkstats.operators import friends
from linkstats.plans import feed as feed_jobs
from linkstats.plans import folder, profile_feed
from linkstats.sources import lines as scans
from linkstats.sources.tables import PROFILES_SCHEMA


def test_ingest_counts_and_rerun(spark, sf001, tmp_path):
    raw = folder.read_feed_lines(spark, sf001)
    out = str(tmp_path / "loaded")
    first = normalize(spark_rows(feed_jobs.ingest_feed_lines(spark, raw, out)))
    again = normalize(spark_rows(feed_jobs.ingest_feed_lines(spark, raw, out)))
    assert first == again
    for source, n_lines, n_loaded, n_rejected in first:
        assert n_lines == n_loaded + n_rejected
        assert n_lines == raw.where(F.col("source") == source).count()
    assert spark.read.parquet(f"{out}/loads").count() == 2
    loaded = feed_jobs.ingested_table(spark, out, "profiles")
    expected = scans.scan_profile_lines(scans.lines_of(raw, scans.PROFILE_SOURCE), strict=False)
    assert normalize(spark_rows(loaded)) == normalize(spark_rows(expected))
    quarantine = feed_jobs.ingested_table(spark, out, "quarantine")
    assert quarantine.columns == ["line_id", "source", "reason", "line"]
    text = {r[0]: r[1] for r in spark_rows(raw.select("line_id", "line"))}
    assert all(text[i] == line for i, line in spark_rows(quarantine.select("line_id", "line")))


def test_from_lines_tasks_quarantine_rejects(spark, sf001, tmp_path):
    raw = folder.read_feed_lines(spark, sf001)
    path = str(tmp_path / "q")
    counts = spark_rows(feed_jobs.country_counts_from_lines(raw, path))
    valid = scans.scan_profile_lines(scans.lines_of(raw, scans.PROFILE_SOURCE), strict=False)
    assert sum(n for _, n in counts) == valid.count()
    rejected = spark.read.parquet(path)
    assert rejected.count() + valid.count() == raw.where(F.col("source") == scans.PROFILE_SOURCE).count()
    assert {r[0] for r in spark_rows(rejected.select("source").distinct())} <= {scans.PROFILE_SOURCE}


def test_friend_counts_chained_through_text(spark, sf001, tmp_path):
    raw = folder.read_feed_lines(spark, sf001)
    got = spark_rows(feed_jobs.friend_counts_from_lines(spark, raw, str(tmp_path / "chain")))
    edges = scans.scan_friendship_lines(scans.lines_of(raw, scans.FRIENDSHIP_SOURCE), strict=False)
    people = scans.scan_profile_lines(scans.lines_of(raw, scans.PROFILE_SOURCE), strict=False)
    last_name = people.groupBy("id").agg(F.max_by("name", "line_id").alias("name"))
    direct = friends.friend_counts(edges, last_name.select("id", "name"))
    assert normalize(got) == normalize(spark_rows(direct))
    assert len({r[0] for r in got}) == len(got)


def test_ingest_with_missing_sources(spark, tmp_path):
    # Made-up feed with profile lines only, one of them malformed.
    raw = spark.createDataFrame(
        [(1, "myPage.csv", "1,Ada,British   ,44,Chess"), (2, "myPage.csv", "x,Ben,French    ,33,Rowing")],
        "line_id BIGINT, source STRING, line STRING",
    )
    out = str(tmp_path / "loaded")
    assert spark_rows(feed_jobs.ingest_feed_lines(spark, raw, out)) == [("myPage.csv", 2, 1, 1)]
    assert feed_jobs.ingested_table(spark, out, "friendships").count() == 0
    assert spark_rows(feed_jobs.ingested_table(spark, out, "quarantine").select("line_id", "reason")) == [(2, "bad_integer")]


def test_profiles_are_updated_from_lines(spark, tmp_path):
    # Made-up profiles and lines: one changed twice, one unchanged, a new one, an invalid line and one of another file.
    stored = spark.createDataFrame([(1, "Ada", "British", 44, "Chess"), (2, "Ben", None, 33, ""), (3, "Cy", "French", 33, "Golf")], PROFILES_SCHEMA)
    lines = ["1,Ada,British,44,Golf", "1,Ada,British,44,Rowing", "3,Cy,French,33,Golf", "7,Dee,German,49,", "x,Eve,German,49,Chess"]
    feed_lines = spark.createDataFrame([*((i, "myPage.csv", line) for i, line in enumerate(lines)), (9, "friends.csv", "1,2,3,x")], "line_id BIGINT, source STRING, line STRING")
    root = str(tmp_path / "out")
    found = {row.id: (row.hobby, row.change) for row in profile_feed.apply_profile_feed(stored, feed_lines, root).collect()}
    assert found == {1: ("Rowing", "changed"), 2: ("", "kept"), 3: ("Golf", "same"), 7: ("", "new")}
    assert [tuple(row) for row in feed_jobs.ingested_table(spark, root, "profile_history").collect()] == [(1, "Ada", "British", 44, "Chess")]
    assert [row.line for row in feed_jobs.ingested_table(spark, root, "quarantine").collect()] == [lines[4]]
    updated = feed_jobs.ingested_table(spark, root, "profiles").drop("change")
    again = {row.id: (row.hobby, row.change) for row in profile_feed.apply_profile_feed(updated, feed_lines, root).collect()}
    assert again == {id: (hobby, "kept" if id == 2 else "same") for id, (hobby, _) in found.items()}
    assert feed_jobs.ingested_table(spark, root, "profile_history").count() == 0
