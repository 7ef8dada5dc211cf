"""Column expressions shared by the scans, operators and reports.

Every function here returns a ``Column`` built from ``pyspark.sql.functions``
so that it stays inside whole-stage code generation; none of them runs Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds in one day, and the fixed clock of the access log.
SECONDS_PER_DAY = 86_400
DEFAULT_NOW = 1_000_000
DEFAULT_IDLE_DAYS = 5

# An integer field: optional spaces, an optional sign, decimal digits, optional spaces.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# A bare integer: an optional sign followed only by digits, no spaces.
BARE_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str) -> Column:
    """Split ``line`` at every literal ``sep``, keeping empty fields, trailing ones too."""
    pattern = "\\t" if sep == "\t" else sep
    return F.split(_col(line), pattern, -1)


def field(fields: Column | str, i: int) -> Column:
    """Field ``i`` (0-based) of an array of fields, or null when the line is too short."""
    return F.get(_col(fields), i)


def is_integer_text(s: Column | str, bits: int = 64) -> Column:
    """True when ``s`` is an integer that fits a signed ``bits``-bit value.

    Spaces may surround the number; anything else (``1e6``, ``12x``, empty
    text, a tab) is not an integer. Null is not an integer.
    """
    s = _col(s)
    target = "bigint" if bits == 64 else "int"
    return F.coalesce(
        s.rlike(INTEGER_TEXT) & F.trim(s).try_cast(target).isNotNull(), F.lit(False)
    )


def is_bare_int32(s: Column | str) -> Column:
    """True when ``s`` is a sign and digits only, with no spaces, within 32 bits."""
    s = _col(s)
    return F.coalesce(
        s.rlike(BARE_INTEGER_TEXT) & s.try_cast("int").isNotNull(), F.lit(False)
    )


def floored_last_time(max_time: Column) -> Column:
    """The larger of 0 and a latest time; a missing time counts as 0."""
    return F.greatest(F.coalesce(max_time, F.lit(0)), F.lit(0)).cast("bigint")


def idle_days(now: int, last_time: Column | str) -> Column:
    """Idle days as a double: seconds divided by 60, 60 and 24, in that order."""
    seconds = (F.lit(now) - _col(last_time)).cast("double")
    return seconds / F.lit(60.0) / F.lit(60.0) / F.lit(24.0)


def round_half_up_hundredths(x: Column) -> Column:
    """``floor(x * 100 + 0.5) / 100``: rounds after scaling, so 5.015 stays 5.01.

    ``F.round(x, 2)`` rounds the decimal value instead and would give 5.02.
    """
    return F.floor(x * F.lit(100.0) + F.lit(0.5)).cast("double") / F.lit(100.0)


def ratio(a: Column | str, b: Column | str) -> Column:
    """``a / b`` in double precision, null when ``b`` is 0 or null."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def row_count(weight: str | None = None) -> Column:
    """Rows in a group; with ``weight``, each row stands for that many copies.

    Weighted rows let one pre-aggregated table (one row per key with its
    multiplicity) feed several counting queries with unchanged results.
    """
    if weight is None:
        return F.count(F.lit(1))
    return F.coalesce(F.sum(weight), F.lit(0)).cast("bigint")


def text_or_empty(c: Column | str) -> Column:
    """Render a value as text, with null as empty text."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))
