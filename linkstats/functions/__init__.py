"""Column expressions: field splitting, integer checks, idle days and rounding.

* ``split_fields(line, sep)`` and ``field(fields, i)``: positional fields, empty ones kept.
* ``is_integer_text(s, bits)``: an integer field (sign, digits,
  optional surrounding spaces, in range); scans fail or reject lines where it is not one.
* ``is_bare_int32(s)``: a sign and digits only, within 32 bits (tells access lines apart).
* ``idle_days(now, t)`` and ``round_half_up_hundredths(x)``: idle time in days, rounded after scaling.
* ``ratio(a, b)``: a double ratio that is null for a zero divisor.
* ``floored_last_time``, ``row_count(weight)``, ``text_or_empty``: shared aggregate and rendering pieces.

Equality (padding significant) is ``==`` and substring tests are ``Column.contains``.
"""

from linkstats.functions.columns import (
    DEFAULT_IDLE_DAYS,
    DEFAULT_NOW,
    SECONDS_PER_DAY,
    field,
    floored_last_time,
    idle_days,
    is_bare_int32,
    is_integer_text,
    ratio,
    round_half_up_hundredths,
    row_count,
    split_fields,
    text_or_empty,
)

__all__ = [
    "DEFAULT_IDLE_DAYS",
    "DEFAULT_NOW",
    "SECONDS_PER_DAY",
    "field",
    "floored_last_time",
    "idle_days",
    "is_bare_int32",
    "is_integer_text",
    "ratio",
    "round_half_up_hundredths",
    "row_count",
    "split_fields",
    "text_or_empty",
]
