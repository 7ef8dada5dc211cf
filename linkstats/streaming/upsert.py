"""Merge batches of new friendship rows into a stored per-person in-degree table.

Batches may come in any size and order, and from several streams. Each batch is
reduced to counts per ``friend_id`` (a partial aggregate, so a hot friend is one
row per map task) and appended as a new part that holds only its own people.
The part is then recorded in a log under the batch's key; a batch already in the
log is skipped, so re-applying one after a stop never changes the table. A crash
between both writes leaves a part that no reader takes. The table is the sum of
the recorded parts; :func:`compact_in_degree` replaces them by one now and then.
Nothing written is ever deleted or overwritten.

:func:`start_in_degree_upsert` drives this from a stream of friendship files. A
batch's key then names the stream as well as the batch, since every stream
numbers its batches from zero.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkstats.session import new_folder
from linkstats.sources.tables import FRIENDSHIPS_SCHEMA, read_written_table
from linkstats.streaming.counts import FILES_PER_BATCH, table_stream_source

COUNTS_SCHEMA = "id BIGINT, n_friends BIGINT, part STRING"
# Each part with the batch it holds, or, for a compacted part, the older part it replaces.
LOG_SCHEMA = "part STRING, batch STRING, replaces STRING"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_written_table(spark, f"{root}/log", LOG_SCHEMA)


def applied_batches(spark: SparkSession, root: str) -> list[str]:
    """The keys of all applied batches, in order (for inspection)."""
    return sorted(row.batch for row in _log(spark, root).where("batch IS NOT NULL").select("batch").collect())


def _live_parts(spark: SparkSession, root: str) -> DataFrame:
    log = _log(spark, root)
    replaced = log.where("replaces IS NOT NULL").select(F.col("replaces").alias("part"))
    return log.select("part").distinct().join(replaced, "part", "left_anti")


def _summed(spark: SparkSession, root: str, parts: DataFrame) -> DataFrame:
    counts = read_written_table(spark, f"{root}/counts", COUNTS_SCHEMA, apply_schema=False)
    return counts.join(parts, "part", "left_semi").groupBy("id").agg(F.sum("n_friends").cast("bigint").alias("n_friends"))


def in_degree_table(spark: SparkSession, root: str) -> DataFrame:
    """The current in-degree table."""
    return _summed(spark, root, _live_parts(spark, root))


def _record(spark: SparkSession, root: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")


def _store(counts: DataFrame, root: str) -> str:
    part = f"part-{uuid.uuid4().hex}"
    counts.write.mode("errorifexists").parquet(f"{root}/counts/part={part}")
    return part


def apply_batch(spark: SparkSession, batch: DataFrame, batch_key: str, root: str) -> bool:
    """Add one batch of friendship rows to the table under ``root``.

    Returns False, changing nothing, when ``batch_key`` was applied before.
    """
    if not _log(spark, root).where(F.col("batch") == batch_key).isEmpty():
        return False
    counts = batch.groupBy(F.col("friend_id").alias("id")).agg(F.count(F.lit(1)).alias("n_friends"))
    _record(spark, root, [(_store(counts, root), batch_key, None)])
    return True


def compact_in_degree(spark: SparkSession, root: str) -> int:
    """Replace all current parts by one that holds their sums; returns how many it replaces.

    Batches applied meanwhile stay parts of their own. Run one compaction at a time.
    """
    parts = [row.part for row in _live_parts(spark, root).collect()]
    if len(parts) > 1:
        own = spark.createDataFrame([(part,) for part in parts], "part STRING")
        merged = _store(_summed(spark, root, own), root)
        _record(spark, root, [(merged, None, part) for part in parts])
    return len(parts)


def read_friendship_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Friendship Parquet files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(FRIENDSHIPS_SCHEMA).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def start_in_degree_upsert(
    friendships: DataFrame, root: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    """Apply each micro-batch of a friendship stream to the table under ``root``.

    The stream is known by its checkpoint folder, which stays the same when it restarts.
    """
    spark = friendships.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, f"{checkpoint}#{batch_id}", root)

    writer = friendships.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def incremental_in_degree_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's friendships into a new in-degree table and return the table."""
    root = new_folder(spark, "in_degree")
    folder, file_glob = table_stream_source(data_dir, "friendships")
    stream = read_friendship_stream(spark, folder, file_glob=file_glob, max_files_per_trigger=FILES_PER_BATCH)
    start_in_degree_upsert(stream, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return in_degree_table(spark, f"{root}/table")
