"""Profile analyses: nationality filters and counts per country code.

Both are single-table jobs. The nationality filter is a pushed-down scan
predicate with no shuffle; the country count is a partial + final hash
aggregate whose shuffle carries at most one row per code and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_NATIONALITY = "British   "  # "British" right-padded with spaces to 10 characters

PROFILES_BY_NATIONALITY_SQL = """
SELECT nationality, name, hobby FROM profiles WHERE nationality = 'British   '
"""

PROFILES_BY_NATIONALITY_TRIMMED_SQL = """
SELECT nationality, name, hobby FROM profiles
WHERE trim(nationality, ' ') = trim('British   ', ' ')
"""

PROFILES_PER_COUNTRY_SQL = """
SELECT country_code, count(*) AS n_profiles FROM profiles GROUP BY country_code
"""


def profiles_by_nationality(profiles: DataFrame, nationality: str = DEFAULT_NATIONALITY, trim: bool = False) -> DataFrame:
    """Name and hobby of every profile whose nationality equals ``nationality``.

    The match is exact: case and every space count, so padding is significant
    and null never matches. With ``trim=True`` spaces (only the space character)
    are removed from both ends of both sides first; case still counts.
    Duplicates are kept.
    """
    if trim:
        wanted = nationality.strip(" ")
        predicate = F.trim(F.col("nationality")) == F.lit(wanted)
    else:
        predicate = F.col("nationality") == F.lit(nationality)
    return profiles.where(predicate).select("nationality", "name", "hobby")


def profiles_by_nationality_trimmed(profiles: DataFrame, nationality: str = DEFAULT_NATIONALITY) -> DataFrame:
    """:func:`profiles_by_nationality` ignoring surrounding spaces on both sides."""
    return profiles_by_nationality(profiles, nationality, trim=True)


def profiles_per_country(profiles: DataFrame) -> DataFrame:
    """Profiles per ``country_code``, with one null-code group; not per nationality."""
    return profiles.groupBy("country_code").agg(F.count(F.lit(1)).alias("n_profiles"))
