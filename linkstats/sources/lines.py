"""Positional text lines: the comma- and tab-separated files the tasks exchange.

The files have no header and no quoting. Each line is split at every separator,
empty fields kept, and fields are picked by position; fields beyond those read
are ignored. A line is valid when it has enough fields and every field read as
an integer is one. Splitting and checking are plain column expressions, so a
scan is one narrow, code-generated stage with no shuffle.

A scan is ``strict`` by default: one invalid line fails the job, the way a
positional parser would. With ``strict=False`` invalid lines are left out, and
:func:`line_rejections` lists them with a reason so they can be quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.functions.columns import field, is_bare_int32, is_integer_text, split_fields

# File names under which each kind of line is delivered.
PROFILE_SOURCE = "myPage.csv"
FRIENDSHIP_SOURCE = "friends.csv"
ACCESS_SOURCE = "accessLog.csv"
KEY_VALUE_SOURCE = "part-r-00000"


@dataclass(frozen=True)
class LineLayout:
    """Where each column of a line kind sits, and which fields must be integers.

    ``columns`` maps an output column to ``(position, type)``; type is
    ``"string"``, ``"bigint"`` or ``"int"``. Integer columns are the checked ones.
    """

    sep: str
    min_fields: int
    columns: tuple[tuple[str, int, str], ...]

    def integer_checks(self, fields: Column) -> Column:
        check = F.lit(True)
        for _, pos, kind in self.columns:
            if kind != "string":
                check = check & is_integer_text(field(fields, pos), 64 if kind == "bigint" else 32)
        return check

    def typed_columns(self, fields: Column) -> list[Column]:
        out = []
        for name, pos, kind in self.columns:
            value = field(fields, pos)
            if kind != "string":
                value = F.trim(value).try_cast(kind)
            out.append(value.alias(name))
        return out


PROFILE_LINES = LineLayout(
    ",",
    5,
    (
        ("id", 0, "bigint"),
        ("name", 1, "string"),
        ("nationality", 2, "string"),
        ("country_code", 3, "int"),
        ("hobby", 4, "string"),
    ),
)
FRIENDSHIP_LINES = LineLayout(
    ",",
    4,
    (
        ("rel_id", 0, "string"),
        ("person_id", 1, "bigint"),
        ("friend_id", 2, "bigint"),
        ("detail", 3, "string"),
    ),
)
ACCESS_LINES = LineLayout(
    ",",
    5,
    (
        ("access_id", 0, "string"),
        ("by_who", 1, "bigint"),
        ("what_page", 2, "bigint"),
        ("access_type", 3, "string"),
        ("access_time", 4, "bigint"),
    ),
)
KEY_VALUE_LINES = LineLayout("\t", 2, (("key", 0, "string"), ("value", 1, "string")))

LAYOUT_BY_SOURCE = {
    PROFILE_SOURCE: PROFILE_LINES,
    FRIENDSHIP_SOURCE: FRIENDSHIP_LINES,
    ACCESS_SOURCE: ACCESS_LINES,
    KEY_VALUE_SOURCE: KEY_VALUE_LINES,
}


def _reason(layout: LineLayout, line: Column) -> Column:
    """Null for a valid line, else ``missing_field`` or ``bad_integer``."""
    fields = split_fields(line, layout.sep)
    return (
        F.when(F.size(fields) < layout.min_fields, F.lit("missing_field"))
        .when(~layout.integer_checks(fields), F.lit("bad_integer"))
    )


def _fail_if_invalid(df: DataFrame, reason: Column, what: str) -> DataFrame:
    """Keep every row, but fail the job on the first row with a reason."""
    label = F.coalesce(F.col("line_id").cast("string"), F.lit("?")) if "line_id" in df.columns else F.lit("?")
    error = F.raise_error(F.concat(F.lit(f"invalid {what} line "), label, F.lit(": "), reason))
    return df.where(F.when(reason.isNull(), F.lit(True)).otherwise(error.cast("boolean")))


def parse_lines(lines: DataFrame, layout: LineLayout, strict: bool = True, what: str = "input") -> DataFrame:
    """Typed rows from a DataFrame with a ``line`` column, in ``layout`` order.

    A ``line_id`` column, when present, is carried in front.
    """
    reason = _reason(layout, F.col("line"))
    checked = _fail_if_invalid(lines, reason, what) if strict else lines.where(reason.isNull())
    keep = [F.col("line_id")] if "line_id" in lines.columns else []
    fields = split_fields(F.col("line"), layout.sep)
    return checked.select(*keep, *layout.typed_columns(fields))


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files or folders as one ``line`` column, one row per line."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).withColumnRenamed("value", "line")


def lines_of(feed: DataFrame, *sources: str) -> DataFrame:
    """The ``line_id, line`` rows of a feed table delivered under ``sources``."""
    return feed.where(F.col("source").isin(*sources)).select("line_id", "line")


def scan_profile_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Profile lines to ``[line_id,] id, name, nationality, country_code, hobby``."""
    return parse_lines(lines, PROFILE_LINES, strict, "profile")


def scan_friendship_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Friendship lines to ``[line_id,] rel_id, person_id, friend_id, detail``."""
    return parse_lines(lines, FRIENDSHIP_LINES, strict, "friendship")


def scan_access_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Access lines to ``[line_id,] access_id, by_who, what_page, access_type, access_time``."""
    return parse_lines(lines, ACCESS_LINES, strict, "access")


def scan_key_value_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Tab-separated result lines to ``[line_id,] key, value``, both text."""
    return parse_lines(lines, KEY_VALUE_LINES, strict, "key-value")


def classify_lines_by_delimiter(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Tell profile lines from count lines in one mixed input by their content.

    A line with a comma is a ``profile`` (fields 0 and 1 at commas); any other
    line is a ``count`` (fields 0 and 1 at tabs). Each needs two fields.
    """
    has_comma = F.col("line").contains(",")
    fields = F.when(has_comma, split_fields("line", ",")).otherwise(split_fields("line", "\t"))
    df = lines.select(
        *([F.col("line_id")] if "line_id" in lines.columns else []),
        F.when(has_comma, F.lit("profile")).otherwise(F.lit("count")).alias("kind"),
        fields.alias("_fields"),
    )
    reason = F.when(F.size("_fields") < 2, F.lit("missing_field"))
    checked = _fail_if_invalid(df, reason, "mixed") if strict else df.where(reason.isNull())
    return checked.select(
        *([F.col("line_id")] if "line_id" in lines.columns else []),
        "kind",
        field(F.col("_fields"), 0).alias("key"),
        field(F.col("_fields"), 1).alias("value"),
    )


def classify_lines_by_int_field(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Tell access lines from friendship lines in one mixed input.

    Field 3 decides: a bare 32-bit integer (sign and digits, no spaces) means
    ``access``, anything else ``friendship``. A line needs four fields with
    integers in fields 1 and 2; key and value are fields 1 and 2 as text.
    """
    fields = split_fields("line", ",")
    df = lines.select(
        *([F.col("line_id")] if "line_id" in lines.columns else []),
        fields.alias("_fields"),
    )
    f = F.col("_fields")
    reason = F.when(F.size(f) < 4, F.lit("missing_field")).when(
        ~(is_integer_text(field(f, 1)) & is_integer_text(field(f, 2))), F.lit("bad_integer")
    )
    checked = _fail_if_invalid(df, reason, "mixed") if strict else df.where(reason.isNull())
    return checked.select(
        *([F.col("line_id")] if "line_id" in lines.columns else []),
        F.when(is_bare_int32(field(f, 3)), F.lit("access")).otherwise(F.lit("friendship")).alias("kind"),
        field(f, 1).alias("key"),
        field(f, 2).alias("value"),
    )


def line_rejections(feed: DataFrame) -> DataFrame:
    """Every feed line that its source's layout rejects: ``line_id, source, reason, line``.

    Lines of an unknown source are not judged.
    """
    reason = F.lit(None).cast("string")
    for source, layout in LAYOUT_BY_SOURCE.items():
        reason = F.when(F.col("source") == source, _reason(layout, F.col("line"))).otherwise(reason)
    return (
        feed.where(F.col("source").isin(*LAYOUT_BY_SOURCE))
        .select("line_id", "source", reason.alias("reason"), "line")
        .where(F.col("reason").isNotNull())
    )


# Reference SQL (DuckDB, over a ``feed_lines`` view) for the lenient scans and
# the rejection list. DuckDB lists are 1-based: ``f[1]`` is field 0.


def _sql_int(x: str, sql_type: str = "BIGINT") -> str:
    return f"coalesce(regexp_full_match({x}, ' *[+-]?[0-9]+ *') AND TRY_CAST(trim({x}) AS {sql_type}) IS NOT NULL, false)"


def _sql_fields(sources: str, sep: str = "','") -> str:
    return f"SELECT line_id, source, line, string_split(line, {sep}) AS f FROM feed_lines WHERE source IN ({sources})"


SCAN_PROFILE_LINES_SQL = f"""
SELECT line_id, TRY_CAST(trim(f[1]) AS BIGINT) AS id, f[2] AS name, f[3] AS nationality,
       TRY_CAST(trim(f[4]) AS INTEGER) AS country_code, f[5] AS hobby
FROM ({_sql_fields("'myPage.csv'")})
WHERE len(f) >= 5 AND {_sql_int("f[1]")} AND {_sql_int("f[4]", "INTEGER")}
"""

SCAN_FRIENDSHIP_LINES_SQL = f"""
SELECT line_id, f[1] AS rel_id, TRY_CAST(trim(f[2]) AS BIGINT) AS person_id,
       TRY_CAST(trim(f[3]) AS BIGINT) AS friend_id, f[4] AS detail
FROM ({_sql_fields("'friends.csv'")})
WHERE len(f) >= 4 AND {_sql_int("f[2]")} AND {_sql_int("f[3]")}
"""

SCAN_ACCESS_LINES_SQL = f"""
SELECT line_id, f[1] AS access_id, TRY_CAST(trim(f[2]) AS BIGINT) AS by_who,
       TRY_CAST(trim(f[3]) AS BIGINT) AS what_page, f[4] AS access_type,
       TRY_CAST(trim(f[5]) AS BIGINT) AS access_time
FROM ({_sql_fields("'accessLog.csv'")})
WHERE len(f) >= 5 AND {_sql_int("f[2]")} AND {_sql_int("f[3]")} AND {_sql_int("f[5]")}
"""

SCAN_KEY_VALUE_LINES_SQL = f"""
SELECT line_id, f[1] AS key, f[2] AS value
FROM ({_sql_fields("'part-r-00000'", "chr(9)")})
WHERE len(f) >= 2
"""

CLASSIFY_LINES_BY_DELIMITER_SQL = """
SELECT line_id, CASE WHEN contains(line, ',') THEN 'profile' ELSE 'count' END AS kind,
       f[1] AS key, f[2] AS value
FROM (SELECT line_id, line,
             CASE WHEN contains(line, ',') THEN string_split(line, ',')
                  ELSE string_split(line, chr(9)) END AS f
      FROM feed_lines WHERE source IN ('myPage.csv', 'part-r-00000'))
WHERE len(f) >= 2
"""

CLASSIFY_LINES_BY_INT_FIELD_SQL = f"""
SELECT line_id,
       CASE WHEN coalesce(regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL, false)
            THEN 'access' ELSE 'friendship' END AS kind,
       f[2] AS key, f[3] AS value
FROM ({_sql_fields("'friends.csv', 'accessLog.csv'")})
WHERE len(f) >= 4 AND {_sql_int("f[2]")} AND {_sql_int("f[3]")}
"""

JUDGED_FEED_LINES_SQL = f"""
SELECT line_id, source, line, CASE
  WHEN source = 'myPage.csv' AND len(f) < 5 THEN 'missing_field'
  WHEN source = 'myPage.csv' AND NOT ({_sql_int("f[1]")} AND {_sql_int("f[4]", "INTEGER")}) THEN 'bad_integer'
  WHEN source = 'friends.csv' AND len(f) < 4 THEN 'missing_field'
  WHEN source = 'friends.csv' AND NOT ({_sql_int("f[2]")} AND {_sql_int("f[3]")}) THEN 'bad_integer'
  WHEN source = 'accessLog.csv' AND len(f) < 5 THEN 'missing_field'
  WHEN source = 'accessLog.csv' AND NOT ({_sql_int("f[2]")} AND {_sql_int("f[3]")} AND {_sql_int("f[5]")})
       THEN 'bad_integer'
  WHEN source = 'part-r-00000' AND len(f) < 2 THEN 'missing_field'
END AS reason
FROM (SELECT line_id, source, line,
             string_split(line, CASE WHEN source = 'part-r-00000' THEN chr(9) ELSE ',' END) AS f
      FROM feed_lines
      WHERE source IN ('myPage.csv', 'friends.csv', 'accessLog.csv', 'part-r-00000'))
"""

VALIDATE_FEED_LINES_SQL = f"""
SELECT line_id, source, reason FROM ({JUDGED_FEED_LINES_SQL}) WHERE reason IS NOT NULL
"""
