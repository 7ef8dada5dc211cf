"""The eight task reports as ``key, value`` text, and the jobs that write them.

:data:`LINE_FORMATS` states every report's line format as text;
:func:`render` fills one in from a typed result, and each ``*_lines``
function runs an analysis and renders it. Each row becomes one
``key<TAB>value`` line. :func:`write_report` writes the lines
with Spark's text writer (the CSV writer would trim padding and escape
quotes) and refuses an existing output folder. :func:`run_report` is the
end-to-end job: inputs given as DataFrames, tables, Parquet or headerless
comma-separated files, one output folder.

The counting reports accept an optional ``weight`` column so that
:func:`all_task_reports` can feed them pre-aggregated inputs.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.functions.columns import DEFAULT_IDLE_DAYS, DEFAULT_NOW, text_or_empty
from linkstats.operators import activity, friends
from linkstats.operators import profiles as profile_ops
from linkstats.operators.profiles import DEFAULT_NATIONALITY
from linkstats.sources.tables import Input, load_input

# Which inputs each report reads.
REPORT_INPUTS = {
    "british_users": ("profiles",),
    "top_pages": ("access_log", "profiles"),
    "top_profiles": ("access_log", "profiles"),
    "country_counts": ("profiles",),
    "friend_counts": ("friendships", "profiles"),
    "repeat_visitors": ("access_log",),
    "unvisited_friends": ("friendships", "access_log"),
    "inactive_users": ("access_log",),
    "above_average": ("friendships", "profiles"),
    "above_average_named": ("friendships", "profiles"),
    "above_reciprocal_named": ("friendships", "profiles"),
}

# The report each task letter writes in the all-tasks job.
TASK_REPORTS = {
    "a": "british_users",
    "b": "top_pages",
    "c": "country_counts",
    "d": "friend_counts",
    "e": "repeat_visitors",
    "f": "unvisited_friends",
    "g": "inactive_users",
    "h": "above_average",
}


# Report line formats, one per layout: the key, a tab, then the value. Each
# {column} is filled with that column as text, null as empty text.
LINE_FORMATS = {
    "british_users": "{nationality}\t{name}, {hobby}",
    "top_pages": "{page_id}\t{name} from {nationality}",
    "top_profiles": "{page_id}\t{name} from {nationality} has {n_accesses} accesses",
    "top_profiles_without_owner": "{page_id}\t has {n_accesses} accesses",
    "country_counts": "{country_code}\t{n_profiles}",
    "friend_counts": "{name}\thas {n_friends} friends",
    "repeat_visitors": "{by_who}\t{n_accesses}, {n_pages}",
    "unvisited_friends": "{person_id}\t{friend_id}",
    "inactive_users": "{by_who}\t{days_since} days since last access.",
    "above_average": "{id}\tis famous and happy with {n_friends} friends",
    "above_average_named": "{name}\t{n_friends}",
    "above_reciprocal_named": "{name}\t{n_friends}",
}

_FIELD = re.compile(r"\{(\w+)\}")


def _filled(template: str) -> Column:
    """A text column spelling ``template`` with each ``{column}`` filled in."""
    parts, pos = [], 0
    for m in _FIELD.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        parts.append(text_or_empty(m.group(1)))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def _key_value(layout: str) -> tuple[Column, Column]:
    key, value = LINE_FORMATS[layout].split("\t", 1)
    return _filled(key), _filled(value)


def render(rows: DataFrame, layout: str) -> DataFrame:
    """Typed result rows as ``key, value`` text in the named layout.

    Doubles render as the shortest decimal that reads back as the same
    double, with at least one fractional digit (``5.0``, ``5.01``). For
    ``top_profiles``, a row without an owner uses the ``without_owner``
    format; a ``has_profile`` column, when present, says which rows have one,
    otherwise a row with neither name nor nationality has none.
    """
    key, value = _key_value(layout)
    if layout == "top_profiles":
        owned = F.col("has_profile") if "has_profile" in rows.columns else (
            F.col("name").isNotNull() | F.col("nationality").isNotNull()
        )
        _, bare = _key_value("top_profiles_without_owner")
        value = F.when(owned, value).otherwise(bare)
    return rows.select(key.alias("key"), value.alias("value"))


LAYOUTS = tuple(name for name in LINE_FORMATS if name != "top_profiles_without_owner")


def british_users_lines(profiles: DataFrame, nationality: str = DEFAULT_NATIONALITY) -> DataFrame:
    """Task a: name and hobby of each profile of one nationality (exact match)."""
    return render(profile_ops.profiles_by_nationality(profiles, nationality), "british_users")


def top_pages_lines(access_log: DataFrame, profiles: DataFrame, k: int = activity.DEFAULT_TOP_K, weight=None) -> DataFrame:
    """Task b, two-step form: the top ``k`` pages with owner; count not shown."""
    return render(activity.top_pages_with_profile(access_log, profiles, k, weight), "top_pages")


def top_profiles_lines(access_log: DataFrame, profiles: DataFrame, k: int = activity.DEFAULT_TOP_K, weight=None) -> DataFrame:
    """Task b, one-step form: top ``k`` pages or profiles with their counts."""
    rows = activity.top_profiles_with_counts(access_log, profiles, k, weight, with_owner_flag=True)
    return render(rows, "top_profiles")


def country_counts_lines(profiles: DataFrame) -> DataFrame:
    """Task c: profiles per country code, in ascending code order, the null code first."""
    rows = profile_ops.profiles_per_country(profiles).orderBy(F.asc_nulls_first("country_code"))
    return render(rows, "country_counts")


def friend_counts_lines(friendships: DataFrame, profiles: DataFrame, weight=None) -> DataFrame:
    """Task d: incoming friendship rows for every profile and listed friend, by name."""
    return render(friends.friend_counts(friendships, profiles, weight), "friend_counts")


def repeat_visitors_lines(access_log: DataFrame, weight=None, unique_pairs: bool = False) -> DataFrame:
    """Task e: visitors who opened some page more than once, with total and distinct counts."""
    return render(activity.repeat_visitors(access_log, weight, unique_pairs), "repeat_visitors")


def unvisited_friends_lines(friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Task f: each listed friend whose page the person never opened."""
    return render(friends.unvisited_friends(friendships, access_log), "unvisited_friends")


def inactive_users_lines(access_log: DataFrame, now: int = DEFAULT_NOW, days: int = DEFAULT_IDLE_DAYS) -> DataFrame:
    """Task g: visitors idle ``days`` or more before ``now``, with idle days."""
    return render(activity.inactive_users(access_log, now, days), "inactive_users")


def above_average_lines(friendships: DataFrame, profiles: DataFrame, weight=None) -> DataFrame:
    """Task h, two-step form: people above the mean listed-friend count, by ID."""
    return render(friends.above_average_people(friendships, profiles, weight), "above_average")


def above_average_named_lines(friendships: DataFrame, profiles: DataFrame, weight=None) -> DataFrame:
    """Task h, one-step form: people above the mean, by name."""
    return render(friends.above_average_named(friendships, profiles, weight), "above_average_named")


def above_reciprocal_named_lines(friendships: DataFrame, profiles: DataFrame, weight=None) -> DataFrame:
    """Task h with the profiles-per-friendship threshold, by name."""
    return render(friends.above_reciprocal_named(friendships, profiles, weight), "above_reciprocal_named")


REPORT_LINES = {
    "british_users": british_users_lines,
    "top_pages": top_pages_lines,
    "top_profiles": top_profiles_lines,
    "country_counts": country_counts_lines,
    "friend_counts": friend_counts_lines,
    "repeat_visitors": repeat_visitors_lines,
    "unvisited_friends": unvisited_friends_lines,
    "inactive_users": inactive_users_lines,
    "above_average": above_average_lines,
    "above_average_named": above_average_named_lines,
    "above_reciprocal_named": above_reciprocal_named_lines,
}


def ordered_report(df: DataFrame, key: str, as_text: bool = False) -> DataFrame:
    """Sort a result by ``key`` before writing it: numerically, or bytewise as text.

    A text-keyed report sorts ``10`` before ``2``. The sort is a range-partitioned
    global sort, and :func:`write_report` keeps its order across part files.
    """
    return df.orderBy(F.col(key).cast("string") if as_text else F.col(key))


def report_text(lines: DataFrame) -> DataFrame:
    """One ``value`` column holding ``key<TAB>value`` per row, null parts as empty text.

    A tab in a key or a line feed anywhere could not be read back as the same
    row, so writing such a row fails with an error that shows it.
    """
    key, value = text_or_empty("key"), text_or_empty("value")
    unsafe = key.contains("\t") | key.contains("\n") | value.contains("\n")
    error = F.raise_error(F.concat(F.lit("a report line cannot hold this row: "), key, F.lit(" / "), value)).cast("string")
    return lines.select(*(c for c in lines.columns if c == "task"), F.when(unsafe, error).otherwise(F.concat(key, F.lit("\t"), value)).alias("value"))


def write_report(df: DataFrame, path: str, layout: str | None = None) -> None:
    """Write ``key<TAB>value`` text lines into a new folder; fail if ``path`` exists.

    ``df`` holds ``key, value`` rows, or with ``layout`` (a name in
    :data:`LINE_FORMATS`) the typed result that layout renders. Row order is kept:
    a sorted report is written in sorted part-file order.
    """
    lines = render(df, layout) if layout else df
    report_text(lines).write.mode("errorifexists").text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read report lines back as ``key, value``: the text before and after the first tab."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path, lineSep="\n").select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))


def run_report(
    spark: SparkSession,
    report: str,
    out: str,
    inputs: dict[str, Input],
    fmt: str = "parquet",
    **options: str | int,
) -> DataFrame:
    """Run one report end to end and return its lines as written.

    ``options`` are the report's own parameters: ``nationality``, ``k``, ``now``
    or ``days``.

    ``inputs`` maps ``profiles``, ``friendships`` and ``access_log`` to a
    DataFrame or a location in ``fmt`` (``parquet``, ``csv`` or ``table``).
    """
    frames = [load_input(spark, kind, inputs[kind], fmt) for kind in REPORT_INPUTS[report]]
    lines = REPORT_LINES[report](*frames, **options)
    write_report(lines, out)
    return read_report(spark, out)


def reduce_inputs(
    profiles: DataFrame, friendships: DataFrame, access_log: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reduce the inputs once for all tasks: ``people, edges, visits``.

    The access log becomes one row per (visitor, page) with its row count
    ``n`` and latest ``access_time``; the friendships one row per (person,
    friend) with its row count ``n``. Both reductions shuffle on the pair, so
    no hot visitor or page forms a heavy group, and with ``n`` as row weight
    every task's counts, maxima and distinct pairs stay unchanged.
    """
    visits = access_log.groupBy("by_who", "what_page").agg(
        F.count(F.lit(1)).alias("n"), F.max("access_time").alias("access_time")
    )
    edges = friendships.groupBy("person_id", "friend_id").agg(F.count(F.lit(1)).alias("n"))
    people = profiles.select("id", "name", "nationality", "country_code", "hobby")
    return people, edges, visits


def task_report_lines(people: DataFrame, edges: DataFrame, visits: DataFrame) -> DataFrame:
    """All eight task reports as ``task, key, value`` from :func:`reduce_inputs` output."""
    parts = {
        "a": british_users_lines(people),
        "b": top_pages_lines(visits, people, weight="n"),
        "c": country_counts_lines(people),
        "d": friend_counts_lines(edges, people, weight="n"),
        "e": repeat_visitors_lines(visits, weight="n", unique_pairs=True),
        "f": unvisited_friends_lines(edges, visits),
        "g": inactive_users_lines(visits),
        "h": above_average_lines(edges, people, weight="n"),
    }
    tagged = [df.select(F.lit(task).alias("task"), "key", "value") for task, df in parts.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def all_task_reports(
    spark: SparkSession, out_root: str, inputs: dict[str, Input], fmt: str = "parquet"
) -> DataFrame:
    """Run tasks a to h in one job; each task's lines go to ``out_root/task=<letter>``.

    Each input is read once: its reduction (see :func:`reduce_inputs`) is
    persisted and shared by every task that needs it, and one write with
    ``partitionBy("task")`` produces all eight folders. The reductions can be
    nearly as large as the inputs, so they are kept on executor disk, not in
    execution memory; a lost block is recomputed from its lineage. Fails
    before writing if ``out_root`` exists. Returns ``task, key, value`` as
    written.
    """
    profiles = load_input(spark, "profiles", inputs["profiles"], fmt)
    friendships = load_input(spark, "friendships", inputs["friendships"], fmt)
    access_log = load_input(spark, "access_log", inputs["access_log"], fmt)
    reduced = [df.persist(StorageLevel.DISK_ONLY) for df in reduce_inputs(profiles, friendships, access_log)]
    try:
        lines = task_report_lines(*reduced)
        report_text(lines).write.mode("errorifexists").partitionBy("task").text(out_root)
    finally:
        for df in reduced:
            df.unpersist()
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(out_root, lineSep="\n").select(
        F.col("task").cast("string").alias("task"), F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value")
    )


# Reference SQL (DuckDB, over ``profiles``, ``friendships`` and ``access_log``
# views) for the report lines with default parameters.

BRITISH_USERS_REPORT_SQL = """
SELECT nationality AS key, coalesce(name, '') || ', ' || coalesce(hobby, '') AS value
FROM profiles WHERE nationality = 'British   '
"""

TOP_PAGES_REPORT_SQL = """
SELECT CAST(t.page_id AS VARCHAR) AS key, coalesce(p.name, '') || ' from ' || coalesce(p.nationality, '') AS value
FROM (SELECT what_page AS page_id, count(*) AS n FROM access_log
      GROUP BY what_page ORDER BY n DESC, page_id LIMIT 8) t
LEFT JOIN profiles p ON p.id = t.page_id
"""

TOP_PROFILES_REPORT_SQL = """
SELECT CAST(page_id AS VARCHAR) AS key,
       CASE WHEN has_profile THEN coalesce(name, '') || ' from ' || coalesce(nationality, '') ELSE '' END
       || ' has ' || CAST(n AS VARCHAR) || ' accesses' AS value
FROM (SELECT coalesce(c.page_id, p.id) AS page_id, p.name, p.nationality, p.id IS NOT NULL AS has_profile,
             coalesce(c.n, 0) AS n
      FROM (SELECT what_page AS page_id, count(*) AS n FROM access_log GROUP BY what_page) c
      FULL JOIN profiles p ON p.id = c.page_id
      ORDER BY n DESC, page_id LIMIT 8)
"""

COUNTRY_COUNTS_REPORT_SQL = """
SELECT coalesce(CAST(country_code AS VARCHAR), '') AS key, CAST(count(*) AS VARCHAR) AS value
FROM profiles GROUP BY country_code
"""

FRIEND_COUNTS_REPORT_SQL = """
SELECT coalesce(p.name, '') AS key, 'has ' || CAST(coalesce(d.n, 0) AS VARCHAR) || ' friends' AS value
FROM profiles p
FULL JOIN (SELECT friend_id AS id, count(*) AS n FROM friendships GROUP BY friend_id) d ON p.id = d.id
"""

REPEAT_VISITORS_REPORT_SQL = """
SELECT CAST(by_who AS VARCHAR) AS key, CAST(n_accesses AS VARCHAR) || ', ' || CAST(n_pages AS VARCHAR) AS value
FROM (SELECT by_who, count(*) AS n_accesses, count(DISTINCT what_page) AS n_pages
      FROM access_log GROUP BY by_who)
WHERE n_accesses <> n_pages
"""

UNVISITED_FRIENDS_REPORT_SQL = """
SELECT CAST(person_id AS VARCHAR) AS key, CAST(friend_id AS VARCHAR) AS value FROM (
  SELECT person_id, friend_id FROM friendships
  EXCEPT
  SELECT by_who, what_page FROM access_log)
"""

INACTIVE_USERS_REPORT_SQL = """
SELECT CAST(by_who AS VARCHAR) AS key,
       CAST(floor(CAST(1000000 - last_time AS DOUBLE) / 60 / 60 / 24 * 100 + 0.5) / 100 AS VARCHAR)
       || ' days since last access.' AS value
FROM (SELECT by_who, greatest(coalesce(max(access_time), 0), 0) AS last_time
      FROM access_log GROUP BY by_who)
WHERE 1000000 - last_time >= 5 * 86400
"""

_ABOVE_MEAN = """
  SELECT person_id AS id, count(*) AS n FROM friendships GROUP BY person_id
  HAVING count(*) > (SELECT CAST(count(*) AS DOUBLE) FROM friendships)
                    / nullif((SELECT count(*) FROM profiles), 0)
"""

ABOVE_AVERAGE_REPORT_SQL = f"""
SELECT CAST(id AS VARCHAR) AS key, 'is famous and happy with ' || CAST(n AS VARCHAR) || ' friends' AS value
FROM ({_ABOVE_MEAN})
"""

ABOVE_AVERAGE_NAMED_REPORT_SQL = f"""
SELECT coalesce(p.name, '') AS key, CAST(a.n AS VARCHAR) AS value
FROM ({_ABOVE_MEAN}) a LEFT JOIN profiles p ON p.id = a.id
"""

ABOVE_RECIPROCAL_NAMED_REPORT_SQL = """
SELECT coalesce(p.name, '') AS key, CAST(a.n AS VARCHAR) AS value
FROM (SELECT person_id AS id, count(*) AS n FROM friendships GROUP BY person_id
      HAVING count(*) > (SELECT CAST(count(*) AS DOUBLE) FROM profiles)
                        / nullif((SELECT count(*) FROM friendships), 0)) a
LEFT JOIN profiles p ON p.id = a.id
"""

ALL_TASK_REPORTS_SQL = f"""
SELECT 'a' AS task, key, value FROM ({BRITISH_USERS_REPORT_SQL})
UNION ALL SELECT 'b', key, value FROM ({TOP_PAGES_REPORT_SQL})
UNION ALL SELECT 'c', key, value FROM ({COUNTRY_COUNTS_REPORT_SQL})
UNION ALL SELECT 'd', key, value FROM ({FRIEND_COUNTS_REPORT_SQL})
UNION ALL SELECT 'e', key, value FROM ({REPEAT_VISITORS_REPORT_SQL})
UNION ALL SELECT 'f', key, value FROM ({UNVISITED_FRIENDS_REPORT_SQL})
UNION ALL SELECT 'g', key, value FROM ({INACTIVE_USERS_REPORT_SQL})
UNION ALL SELECT 'h', key, value FROM ({ABOVE_AVERAGE_REPORT_SQL})
"""
