"""Clean copies of the network tables, with an account of what was left out."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.plans.feed import commit_load

#: Each table's row ID and the two columns that name people.
ROWS_NAMING_PEOPLE = {
    "friendships": ("rel_id", "person_id", "friend_id"),
    "access_log": ("access_id", "by_who", "what_page"),
}

#: People are marked by one of so many bits. They are sent to every task as 64 bits a row, which is a million short rows at most.
MARKS = 1 << 26

CLEAN_NETWORK_TABLES_SQL = """
WITH kept AS (
    SELECT 'friendships' AS table_name, rel_id AS row_id, any_value(person_id) AS a, any_value(friend_id) AS b, count(*) AS n
    FROM friendships GROUP BY rel_id
    UNION ALL
    SELECT 'access_log', access_id, any_value(by_who), any_value(what_page), count(*) FROM access_log GROUP BY access_id
), judged AS (
    SELECT *, a NOT IN (SELECT id FROM profiles) OR b NOT IN (SELECT id FROM profiles) AS orphan FROM kept
)
SELECT table_name, sum(n)::BIGINT, (sum(n) - count(*))::BIGINT, count(*) FILTER (orphan), count(*) FILTER (NOT orphan)
FROM judged GROUP BY table_name
UNION ALL
SELECT 'profiles', count(*), 0, 0, count(*) FROM profiles
"""


def _mark(person: str) -> Column:
    return F.pmod(F.xxhash64(person), F.lit(MARKS))


def possibly_naming(rows: DataFrame, people: list[str], ids: DataFrame) -> DataFrame:
    """``rows`` with ``suspect``: true wherever a column of ``people`` is null or names one of ``ids``, and by chance in a few other rows.

    The rows stay where they are, so that only suspects have to be looked up.
    """
    bit = F.expr("shiftleft(1L, int(mark & 63))")
    marks = ids.select(_mark("id").alias("mark")).groupBy(F.shiftright("mark", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    marked, suspect = rows, F.lit(False)
    for person in people:
        theirs = marks.toDF(f"{person}_word", f"{person}_bits")
        marked = marked.withColumn(f"{person}_mark", _mark(person))
        marked = marked.join(F.broadcast(theirs), F.shiftright(f"{person}_mark", 6) == F.col(f"{person}_word"), "left")
        hit = F.expr(f"shiftright({person}_bits, int({person}_mark & 63)) & 1L") == 1
        suspect = suspect | F.col(person).isNull() | F.coalesce(hit, F.lit(False))
    return marked.select(*rows.columns, suspect.alias("suspect"))


def clean_network_tables(profiles: DataFrame, friendships: DataFrame, access_log: DataFrame, out_root: str) -> DataFrame:
    """Write the tables without rows delivered twice and without rows that name people lacking a profile.

    Rows with the same row ID are copies, of which one stays; rows without one are
    no copies of each other. Rows naming people without a profile go, with all their columns, to the tables
    ``friendships_quarantine`` and ``access_log_quarantine``. Profiles are taken
    over whole.

    Each run writes new folders and then commits its load ID, as
    :func:`linkstats.plans.feed.ingest_feed_lines` does, so a rerun replaces
    what :func:`linkstats.plans.feed.ingested_table` reads and nothing is
    deleted. Returns ``table_name, n_rows, n_copies, n_orphans, n_clean``, one
    row per table even where it is empty.
    """
    spark = profiles.sparkSession
    load_id = uuid.uuid4().hex

    def written(df: DataFrame, table: str) -> DataFrame:
        path = f"{out_root}/{table}/load={load_id}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    clean = written(profiles, "profiles")
    account = [("profiles", profiles, clean.limit(0), clean)]
    for table, rows in (("friendships", friendships), ("access_log", access_log)):
        row_id, *people = ROWS_NAMING_PEOPLE[table]
        single = rows.where(F.col(row_id).isNotNull()).groupBy(row_id).agg(F.min(F.struct(*rows.columns)).alias("row")).select("row.*")
        single = single.unionByName(rows.where(F.col(row_id).isNull()))
        named = rows.select(F.explode(F.array(*people)).alias("id")).distinct()
        unknown = named.join(profiles.select("id"), "id", "left_anti").persist(StorageLevel.DISK_ONLY)
        # Most rows name known people only and stay where they are; the others are looked up.
        single = possibly_naming(single, people, unknown).persist(StorageLevel.DISK_ONLY)
        judged = single.where("suspect")
        for column in people:
            judged = judged.join(unknown.select(F.col("id").alias(column), F.lit(True).alias(f"{column}_unknown")), column, "left")
        judged = judged.withColumn("orphan", F.expr(" OR ".join(f"{column} IS NULL OR {column}_unknown IS NOT NULL" for column in people)))
        judged = judged.select(*rows.columns, "orphan").persist(StorageLevel.DISK_ONLY)
        try:
            orphans = written(judged.where("orphan").drop("orphan"), f"{table}_quarantine")
            clean = single.where("NOT suspect").drop("suspect").unionByName(judged.where("NOT orphan").drop("orphan"))
            account.append((table, rows, orphans, written(clean, table)))
        finally:
            for kept in (judged, single, unknown):
                kept.unpersist()
    commit_load(spark, out_root, load_id)

    def total(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    lines = [
        spark.range(1).select(F.lit(table).alias("table_name"), total(rows).alias("n_rows"), total(orphans).alias("n_orphans"), total(clean).alias("n_clean"))
        for table, rows, orphans, clean in account
    ]
    counted = lines[0].unionAll(lines[1]).unionAll(lines[2])
    return counted.select("table_name", "n_rows", F.expr("n_rows - n_orphans - n_clean").alias("n_copies"), "n_orphans", "n_clean")
