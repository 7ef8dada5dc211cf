"""Jobs over raw feed lines: quarantine, ingest, and tasks c, d and g from text.

A feed table has one row per delivered line (``line_id, source, line``).
Every line is judged by the positional layout of its source. Valid lines
become typed rows exactly as the lenient scans give them; rejected lines go
to a quarantine table with their reason and text, so a bad line never stops
a load and is never silently lost.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkstats.operators import activity, friends
from linkstats.operators.profiles import profiles_per_country
from linkstats.plans.reports import read_report, write_report
from linkstats.sources import lines as line_scans
from linkstats.sources.lines import (
    ACCESS_SOURCE,
    FRIENDSHIP_SOURCE,
    KEY_VALUE_SOURCE,
    LAYOUT_BY_SOURCE,
    PROFILE_SOURCE,
    lines_of,
)
from linkstats.sources.tables import read_written_table

# Folder name of the typed table loaded from each source.
TABLE_OF_SOURCE = {
    PROFILE_SOURCE: "profiles",
    FRIENDSHIP_SOURCE: "friendships",
    ACCESS_SOURCE: "access_log",
    KEY_VALUE_SOURCE: "key_value",
}
QUARANTINE = "quarantine"


LOADS = "loads"
LOADS_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("load_id", T.StringType())])


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected lines (``line_id, source, reason, line``) as a new Parquet table; fail if ``path`` exists."""
    rejected.select("line_id", "source", "reason", "line").write.mode("errorifexists").parquet(path)


def quarantine_feed_lines(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Write every rejected feed line with its reason and text; return ``line_id, source, reason``."""
    write_quarantine(line_scans.line_rejections(feed), path)
    return spark.read.parquet(path).select("line_id", "source", "reason")


def _loads(spark: SparkSession, out_root: str) -> DataFrame:
    return read_written_table(spark, f"{out_root}/{LOADS}", LOADS_SCHEMA)


def latest_load(spark: SparkSession, out_root: str) -> str | None:
    """The ID of the last committed load under ``out_root``; one value reaches the driver."""
    return _loads(spark, out_root).agg(F.max_by("load_id", "seq")).first()[0]


def commit_load(spark: SparkSession, out_root: str, load_id: str) -> None:
    """Make a load, whose tables are all written, the one that :func:`ingested_table` reads."""
    last = _loads(spark, out_root).agg(F.max("seq")).first()[0]
    commit = spark.createDataFrame([(0 if last is None else last + 1, load_id)], LOADS_SCHEMA)
    commit.write.mode("append").parquet(f"{out_root}/{LOADS}")


def ingested_table(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """A table of the last committed load, such as ``profiles`` or ``quarantine``."""
    load_id = latest_load(spark, out_root)
    if load_id is None:
        raise ValueError(f"no committed load under {out_root}")
    return spark.read.parquet(f"{out_root}/{table}/load={load_id}")


def ingest_feed_lines(spark: SparkSession, feed: DataFrame, out_root: str) -> DataFrame:
    """Load every feed line into its typed table or the quarantine, and count per source.

    Each run writes ``out_root/<table>/load=<id>`` for every source's table
    (profiles, friendships, access_log, key_value) and for the quarantine,
    all in new folders, then commits the load ID to ``out_root/loads``.
    :func:`ingested_table` reads the last committed load, so a rerun after a
    stop replaces the tables readers see and never duplicates their rows; a
    stopped run's folders are never committed, and nothing is deleted. The
    judged feed is persisted while the tables are written, so the feed is
    read once. Returns ``source, n_lines, n_loaded, n_rejected`` counted from
    the written tables.
    """
    load_id = uuid.uuid4().hex
    judged = feed.where(F.col("source").isin(*LAYOUT_BY_SOURCE)).persist(StorageLevel.DISK_ONLY)
    try:
        for source, layout in LAYOUT_BY_SOURCE.items():
            typed = line_scans.parse_lines(lines_of(judged, source), layout, strict=False)
            typed.write.mode("errorifexists").parquet(f"{out_root}/{TABLE_OF_SOURCE[source]}/load={load_id}")
        write_quarantine(line_scans.line_rejections(judged), f"{out_root}/{QUARANTINE}/load={load_id}")
    finally:
        judged.unpersist()
    commit_load(spark, out_root, load_id)
    loaded = [
        spark.read.parquet(f"{out_root}/{table}/load={load_id}").select(F.lit(source).alias("source"), F.lit(1).alias("ok"))
        for source, table in TABLE_OF_SOURCE.items()
    ]
    rejected = spark.read.parquet(f"{out_root}/{QUARANTINE}/load={load_id}").select("source", F.lit(0).alias("ok"))
    every = loaded[0]
    for df in loaded[1:] + [rejected]:
        every = every.unionByName(df)
    return every.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("ok").cast("bigint").alias("n_loaded"),
        (F.count(F.lit(1)) - F.sum("ok")).cast("bigint").alias("n_rejected"),
    )


def _lenient(feed: DataFrame, source: str, quarantine_path: str | None) -> DataFrame:
    """Valid typed rows of one source; rejected lines go to ``quarantine_path`` when given."""
    if quarantine_path is not None:
        own = feed.where(F.col("source") == source)
        write_quarantine(line_scans.line_rejections(own), quarantine_path)
    return line_scans.parse_lines(lines_of(feed, source), LAYOUT_BY_SOURCE[source], strict=False)


def country_counts_from_lines(feed: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Task c from raw profile lines: valid lines per country code (``' 44'`` equals ``'44'``)."""
    return profiles_per_country(_lenient(feed, PROFILE_SOURCE, quarantine_path))


def inactive_users_from_lines(feed: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Task g from raw access lines: visitors idle five days on the fixed clock."""
    return activity.inactive_users(_lenient(feed, ACCESS_SOURCE, quarantine_path))


def friend_counts_from_lines(spark: SparkSession, feed: DataFrame, work_dir: str) -> DataFrame:
    """Task d chained through a text file: in-degree from friendship lines, then names.

    Step one writes the in-degree of the valid friendship lines as
    ``id<TAB>count`` text to ``work_dir/in_degree`` (as an earlier job's
    output would be). Step two reads it back, parses both fields as numbers
    and full-outer-joins it to the valid profile lines on the numeric ID,
    so ``007`` and ``7`` agree. When several profile lines share an ID, the
    line read last (highest ``line_id``) gives the name. Returns
    ``id, name, n_friends`` with 0 for profiles nobody lists.
    """
    degrees = friends.in_degree(_lenient(feed, FRIENDSHIP_SOURCE, None))
    path = f"{work_dir}/in_degree"
    write_report(degrees.select(F.col("id").alias("key"), F.col("n_friends").alias("value")), path)
    counted = read_report(spark, path).select(
        F.col("key").cast("bigint").alias("id"), F.col("value").cast("bigint").alias("n_friends")
    )
    people = (
        _lenient(feed, PROFILE_SOURCE, None)
        .groupBy("id")
        .agg(F.max_by("name", "line_id").alias("name"))
    )
    return people.join(counted, "id", "full").select(
        "id", "name", F.coalesce("n_friends", F.lit(0)).cast("bigint").alias("n_friends")
    )


INGEST_FEED_LINES_SQL = f"""
SELECT source, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_loaded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected
FROM ({line_scans.JUDGED_FEED_LINES_SQL})
GROUP BY source
"""

COUNTRY_COUNTS_FROM_LINES_SQL = f"""
SELECT country_code, count(*) AS n_profiles FROM ({line_scans.SCAN_PROFILE_LINES_SQL}) GROUP BY country_code
"""

INACTIVE_USERS_FROM_LINES_SQL = f"""
SELECT by_who, floor(CAST(1000000 - last_time AS DOUBLE) / 60 / 60 / 24 * 100 + 0.5) / 100 AS days_since
FROM (SELECT by_who, greatest(coalesce(max(access_time), 0), 0) AS last_time
      FROM ({line_scans.SCAN_ACCESS_LINES_SQL}) GROUP BY by_who)
WHERE 1000000 - last_time >= 5 * 86400
"""
