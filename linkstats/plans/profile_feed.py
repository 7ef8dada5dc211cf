"""Keeping stored profiles up to date from newly delivered lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.plans.feed import QUARANTINE, commit_load, ingested_table, write_quarantine
from linkstats.sources.lines import PROFILE_SOURCE, SCAN_PROFILE_LINES_SQL, line_rejections, lines_of, scan_profile_lines

VALUES = ("name", "nationality", "country_code", "hobby")
UPDATED, REPLACED = "profiles", "profile_history"

APPLY_PROFILE_FEED_SQL = f"""
WITH scanned AS ({SCAN_PROFILE_LINES_SQL}),
last AS (SELECT * FROM scanned QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1)
SELECT coalesce(p.id, l.id) AS id,
       CASE WHEN l.id IS NULL THEN p.name ELSE l.name END, CASE WHEN l.id IS NULL THEN p.nationality ELSE l.nationality END,
       CASE WHEN l.id IS NULL THEN p.country_code ELSE l.country_code END, CASE WHEN l.id IS NULL THEN p.hobby ELSE l.hobby END,
       CASE WHEN l.id IS NULL THEN 'kept' WHEN p.id IS NULL THEN 'new'
            WHEN (p.name, p.nationality, p.country_code, p.hobby) IS DISTINCT FROM (l.name, l.nationality, l.country_code, l.hobby) THEN 'changed'
            ELSE 'same' END
FROM profiles p FULL JOIN last l ON l.id = p.id
"""


def apply_profile_feed(profiles: DataFrame, feed: DataFrame, out_root: str) -> DataFrame:
    """Bring ``profiles`` up to date from the valid profile lines of ``feed``.

    The last line of an ID counts, and replaces all values of the stored profile.
    Returns every profile with its ``change``: ``new``, ``changed``, ``same``, or ``kept`` if no
    line came for it. Values are compared exactly, and null differs from empty text.

    The updated profiles, those that were replaced with their old values
    (``profile_history``), and the invalid lines (``quarantine``) are written under ``out_root``
    in new folders and then committed together, so a rerun after a stop
    replaces what :func:`linkstats.plans.feed.ingested_table` reads.
    """
    spark, load_id = profiles.sparkSession, uuid.uuid4().hex
    delivered = scan_profile_lines(lines_of(feed, PROFILE_SOURCE), strict=False)
    last = delivered.groupBy("id").agg(F.max_by(F.struct(*VALUES), "line_id").alias("line"))
    both = profiles.select("id", F.struct(*VALUES).alias("stored")).join(last, "id", "full")
    differs = F.lit(False)
    for name in VALUES:
        differs |= ~F.col(f"stored.{name}").eqNullSafe(F.col(f"line.{name}"))
    change = F.when(F.col("line").isNull(), "kept").when(F.col("stored").isNull(), "new").when(differs, "changed").otherwise("same")
    judged = both.select("id", F.coalesce("line", "stored").alias("now"), "stored", change.alias("change"))

    path = f"{out_root}/{UPDATED}/load={load_id}"
    judged.select("id", "now.*", "change").write.mode("errorifexists").parquet(path)
    judged.where("change = 'changed'").select("id", "stored.*").write.mode("errorifexists").parquet(f"{out_root}/{REPLACED}/load={load_id}")
    write_quarantine(line_rejections(feed.where(F.col("source") == PROFILE_SOURCE)), f"{out_root}/{QUARANTINE}/load={load_id}")
    commit_load(spark, out_root, load_id)
    return ingested_table(spark, out_root, UPDATED)
