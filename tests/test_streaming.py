"""Streaming tables and the in-degree upsert: final results, restarts and replays."""

from __future__ import annotations

import pytest

from comparisons import normalize, spark_rows
from linkstats.operators import friends
from linkstats.sources.tables import ACCESS_LOG_SCHEMA, FRIENDSHIPS_SCHEMA, read_written_table
from linkstats.streaming import upsert

# Made-up accesses in arrival order: a duplicate delivery, a late row with an
# old time, null and negative times, and a visitor (3) whose newer access
# ends their idleness.
FIRST = [
    ("1", 1, 10, "1", 100),
    ("2", 2, 10, "1", 900000),
    ("3", 3, 11, "2", 500000),
    ("3", 3, 11, "2", 500000),
]
SECOND = [
    ("4", 4, 12, "1", None),
    ("5", 5, 10, "1", -50),
    ("6", 1, 12, " 2", 20),
]
THIRD = [
    ("7", 3, 10, "1", 990000),
    ("8", 2, 11, "", 1),
]


def write_batch(spark, folder, rows, schema=ACCESS_LOG_SCHEMA):
    """Deliver rows as one new Parquet file in the stream's source folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def every_row(spark, rows, schema=ACCESS_LOG_SCHEMA):
    return spark.createDataFrame(rows, schema)


EDGES = [
    ("1", 1, 2, "school"),
    ("2", 1, 3, "work"),
    ("3", 1, 3, "club"),
    ("3", 1, 3, "club"),
    ("4", 2, 1001, "online"),
    ("5", 3, 1001, None),
    ("6", 3, 3, "self"),
]


def test_upsert_in_any_order_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "in_degree")
    batches = {"b": EDGES[3:], "a": EDGES[:3]}
    for key, rows in batches.items():
        assert upsert.apply_batch(spark, every_row(spark, rows, FRIENDSHIPS_SCHEMA), key, root)
    before = normalize(spark_rows(upsert.in_degree_table(spark, root)))
    assert not upsert.apply_batch(spark, every_row(spark, EDGES[:3], FRIENDSHIPS_SCHEMA), "a", root)
    after = normalize(spark_rows(upsert.in_degree_table(spark, root)))
    want = normalize(spark_rows(friends.in_degree(every_row(spark, EDGES, FRIENDSHIPS_SCHEMA))))
    assert before == after == want


def test_upsert_from_stream_restart(spark, tmp_path):
    source = str(tmp_path / "edges")
    root, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    write_batch(spark, source, EDGES[:4], FRIENDSHIPS_SCHEMA)
    stream = upsert.read_friendship_stream(spark, source, max_files_per_trigger=1)
    upsert.start_in_degree_upsert(stream, root, checkpoint).awaitTermination()
    write_batch(spark, source, EDGES[4:], FRIENDSHIPS_SCHEMA)
    stream = upsert.read_friendship_stream(spark, source, max_files_per_trigger=1)
    upsert.start_in_degree_upsert(stream, root, checkpoint).awaitTermination()
    want = normalize(spark_rows(friends.in_degree(every_row(spark, EDGES, FRIENDSHIPS_SCHEMA))))
    assert normalize(spark_rows(upsert.in_degree_table(spark, root))) == want
    assert upsert.applied_batches(spark, root) == [f"{checkpoint}#0", f"{checkpoint}#1"]


def test_two_streams_add_to_one_in_degree_table(spark, tmp_path):
    root = str(tmp_path / "table")
    for name, rows in (("a", EDGES[:3]), ("b", EDGES[3:])):
        write_batch(spark, str(tmp_path / name), rows, FRIENDSHIPS_SCHEMA)
        stream = upsert.read_friendship_stream(spark, str(tmp_path / name))
        upsert.start_in_degree_upsert(stream, root, str(tmp_path / f"checkpoint-{name}")).awaitTermination()
    want = normalize(spark_rows(friends.in_degree(every_row(spark, EDGES, FRIENDSHIPS_SCHEMA))))
    assert normalize(spark_rows(upsert.in_degree_table(spark, root))) == want
    assert upsert.compact_in_degree(spark, root) == 2
    assert upsert.compact_in_degree(spark, root) == 1
    assert normalize(spark_rows(upsert.in_degree_table(spark, root))) == want
    assert upsert.apply_batch(spark, every_row(spark, EDGES[:1], FRIENDSHIPS_SCHEMA), "later", root)
    assert dict(spark_rows(upsert.in_degree_table(spark, root)))[2] == dict(want)[2] + 1


def test_unreadable_table_is_an_error(spark, tmp_path):
    # Made up for the test: a file that is not Parquet where a table is expected.
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        read_written_table(spark, str(bad), "page_id BIGINT, n_accesses BIGINT", apply_schema=False).count()
    written = tmp_path / "written"
    spark.createDataFrame([(1, 2)], "page_id BIGINT, n_accesses BIGINT").write.parquet(str(written))
    assert spark_rows(read_written_table(spark, str(written), "page_id BIGINT, n_accesses BIGINT")) == [(1, 2)]


def test_stored_pairs_are_compared_in_tasks_of_limited_size(spark, tmp_path, monkeypatch, capsys):
    from linkstats.streaming import unvisited

    monkeypatch.setattr(unvisited, "PAIRS_PER_TASK", 10)
    table = str(tmp_path / "table")
    # Every pair is stored by two batches.
    stored = spark.range(200).selectExpr("id % 100 AS person_id", "id % 100 + 1 AS friend_id", "true AS present", "id div 100 AS batch_id")
    stored.write.partitionBy("batch_id").parquet(table)
    friendships = spark.range(100).selectExpr("id AS person_id", "id + 1 + id % 2 AS friend_id")
    found = unvisited.unvisited_friends_now(spark, friendships, table)
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and ", 30), REPARTITION_BY_NUM" in plan
    assert normalize(spark_rows(found)) == [(n, n + 2) for n in range(1, 100, 2)]
