"""Unvisited friends kept current while the access log streams in.

Each micro-batch's distinct (visitor, page) pairs are appended as partition
``batch_id=<n>`` of a visited-pairs table. The stream keeps no state: pairs that
come again, also in a batch replayed after a crash, are stored again, which the
anti-join ignores and :func:`compact_visited_pairs` removes from later reads. A
friendship leaves the result as soon as its first access has been stored:
the current result is :func:`linkstats.operators.friends.unvisited_friends`
over the friendships and the stored pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkstats.operators.friends import unvisited_friends
from linkstats.plans.folder import read_friendships
from linkstats.session import new_folder
from linkstats.streaming.counts import BATCH, FILES_PER_BATCH, PRESENT, compact_changes, read_access_stream, stored_changes, table_stream_source

#: Listed and stored pairs are compared in tasks of about this many.
PAIRS_PER_TASK = 1 << 20

# Key, value columns and DDL schema of the visited-pairs table.
VISITED_PAIRS = (["person_id", "friend_id"], [], "person_id BIGINT, friend_id BIGINT")


def compact_visited_pairs(spark: SparkSession, table: str) -> int | None:
    """Snapshot the distinct stored pairs, so that later reads skip the batches they cover."""
    return compact_changes(spark, table, *VISITED_PAIRS)


def start_visited_pairs(accesses: DataFrame, table: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Start storing the (visitor, page) pairs of an access stream in ``table``."""
    pairs = accesses.select(F.col("by_who").alias("person_id"), F.col("what_page").alias("friend_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = batch.distinct().withColumns({PRESENT: F.lit(True), BATCH: F.lit(batch_id).cast("bigint")})
        stored.write.mode("append").partitionBy(BATCH).parquet(table)

    writer = pairs.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def unvisited_friends_now(spark: SparkSession, friendships: DataFrame, table: str) -> DataFrame:
    """Distinct friendship pairs with no stored access: ``person_id, friend_id``.

    Before the first micro-batch has stored anything, every pair is unvisited.
    Pairs are stored once or more and never removed, so they are compared as they are.
    """
    visited = stored_changes(spark, table, *VISITED_PAIRS)
    accesses = visited.select(F.col("person_id").alias("by_who"), F.col("friend_id").alias("what_page"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (friendships.count() + visited.count()) // PAIRS_PER_TASK)
    return unvisited_friends(friendships, accesses, tasks)


def streaming_unvisited_friends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's access log into a new visited-pairs table; return the unvisited friends."""
    root = new_folder(spark, "visited_pairs")
    folder, file_glob = table_stream_source(data_dir, "access_log")
    stream = read_access_stream(spark, folder, file_glob=file_glob, max_files_per_trigger=FILES_PER_BATCH)
    start_visited_pairs(stream, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return unvisited_friends_now(spark, read_friendships(spark, data_dir), f"{root}/table")
