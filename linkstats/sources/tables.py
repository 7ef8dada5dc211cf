"""Typed inputs: profiles, friendships and the access log.

Each job takes its inputs as a DataFrame, a catalog table, Parquet files or
headerless comma-separated files with positional fields. Whatever the
form, the result has the columns and types below, so every operator also runs
on columnar storage where Parquet pushes filters and prunes columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linkstats.sources.lines import (
    ACCESS_LINES,
    FRIENDSHIP_LINES,
    KEY_VALUE_LINES,
    PROFILE_LINES,
    LineLayout,
    classify_lines_by_delimiter,
    classify_lines_by_int_field,
    parse_lines,
    read_lines,
)

PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("country_code", T.IntegerType()),
        T.StructField("hobby", T.StringType()),
    ]
)
FRIENDSHIPS_SCHEMA = T.StructType(
    [
        T.StructField("rel_id", T.StringType()),
        T.StructField("person_id", T.LongType()),
        T.StructField("friend_id", T.LongType()),
        T.StructField("detail", T.StringType()),
    ]
)
ACCESS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("access_id", T.StringType()),
        T.StructField("by_who", T.LongType()),
        T.StructField("what_page", T.LongType()),
        T.StructField("access_type", T.StringType()),
        T.StructField("access_time", T.LongType()),
    ]
)

_LAYOUTS = {"profiles": PROFILE_LINES, "friendships": FRIENDSHIP_LINES, "access_log": ACCESS_LINES}
_SCHEMAS = {"profiles": PROFILES_SCHEMA, "friendships": FRIENDSHIPS_SCHEMA, "access_log": ACCESS_LOG_SCHEMA}

Input = DataFrame | str | list[str]


def load_input(spark: SparkSession, kind: str, source: Input, fmt: str = "parquet") -> DataFrame:
    """Load one of ``profiles``, ``friendships`` or ``access_log``.

    ``source`` is a DataFrame (used as is), or a location whose ``fmt`` is
    ``parquet``, ``csv`` (headerless positional lines, parsed strictly) or
    ``table`` (a catalog table name).
    """
    if isinstance(source, DataFrame):
        return source
    if fmt == "parquet":
        return spark.read.schema(_SCHEMAS[kind]).parquet(*([source] if isinstance(source, str) else source))
    if fmt == "csv":
        return parse_lines(read_lines(spark, source), _LAYOUTS[kind], strict=True, what=kind)
    if fmt == "table":
        return spark.table(source)
    raise ValueError(f"unknown input format {fmt!r}; use parquet, csv or table")


def load_profiles(spark: SparkSession, source: Input, fmt: str = "parquet") -> DataFrame:
    return load_input(spark, "profiles", source, fmt)


def load_friendships(spark: SparkSession, source: Input, fmt: str = "parquet") -> DataFrame:
    return load_input(spark, "friendships", source, fmt)


def load_access_log(spark: SparkSession, source: Input, fmt: str = "parquet") -> DataFrame:
    return load_input(spark, "access_log", source, fmt)


def scan_profiles(spark: SparkSession, paths: str | list[str], strict: bool = True) -> DataFrame:
    """Read headerless profile files: ``id, name, nationality, country_code, hobby``."""
    return parse_lines(read_lines(spark, paths), PROFILE_LINES, strict, "profile")


def scan_friendships(spark: SparkSession, paths: str | list[str], strict: bool = True) -> DataFrame:
    """Read headerless friendship files: ``rel_id, person_id, friend_id, detail``."""
    return parse_lines(read_lines(spark, paths), FRIENDSHIP_LINES, strict, "friendship")


def scan_access_log(spark: SparkSession, paths: str | list[str], strict: bool = True) -> DataFrame:
    """Read headerless access-log files: ``access_id, by_who, what_page, access_type, access_time``."""
    return parse_lines(read_lines(spark, paths), ACCESS_LINES, strict, "access")


def scan_key_value(spark: SparkSession, paths: str | list[str], strict: bool = True) -> DataFrame:
    """Read an earlier report's ``key<TAB>value`` lines back as two text columns."""
    return parse_lines(read_lines(spark, paths), KEY_VALUE_LINES, strict, "key-value")


def scan_mixed_records(
    spark: SparkSession, paths: str | list[str], rule: str = "delimiter", strict: bool = True
) -> DataFrame:
    """Read several files as one input and tell each line's kind from its content.

    ``rule="delimiter"``: a line with a comma is a ``profile``, any other a
    ``count`` (tab-separated). ``rule="int_field"``: field 3 being a bare
    32-bit integer means ``access``, anything else ``friendship``. Returns
    ``kind, key, value`` as text.
    """
    lines = read_lines(spark, paths)
    if rule == "delimiter":
        return classify_lines_by_delimiter(lines, strict)
    if rule == "int_field":
        return classify_lines_by_int_field(lines, strict)
    raise ValueError(f"unknown rule {rule!r}; use delimiter or int_field")


# Read errors meaning nothing has been written at a path yet: the folder is
# missing, or it exists but holds no data files.
NOT_WRITTEN_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_written_table(
    spark: SparkSession, path: str, schema: T.StructType | str, apply_schema: bool = True
) -> DataFrame:
    """The Parquet table at ``path``, or an empty table of ``schema`` if nothing is written there yet.

    With ``apply_schema`` the files are read with ``schema``; otherwise with
    the schema they carry (for tables holding more columns than ``schema``
    names). Any other read error is raised.
    """
    try:
        if apply_schema:
            return spark.read.schema(schema).parquet(path)
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOT_WRITTEN_YET:
            raise
        return spark.createDataFrame([], schema)
