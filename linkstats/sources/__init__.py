"""Sources: typed table loading and positional text-line scans."""

from linkstats.sources.lines import (
    ACCESS_SOURCE,
    FRIENDSHIP_SOURCE,
    KEY_VALUE_SOURCE,
    PROFILE_SOURCE,
    classify_lines_by_delimiter,
    classify_lines_by_int_field,
    line_rejections,
    lines_of,
    parse_lines,
    read_lines,
    scan_access_lines,
    scan_friendship_lines,
    scan_key_value_lines,
    scan_profile_lines,
)
from linkstats.sources.tables import (
    ACCESS_LOG_SCHEMA,
    FRIENDSHIPS_SCHEMA,
    PROFILES_SCHEMA,
    load_access_log,
    load_friendships,
    load_input,
    load_profiles,
    read_written_table,
    scan_access_log,
    scan_friendships,
    scan_key_value,
    scan_mixed_records,
    scan_profiles,
)

__all__ = [
    "ACCESS_LOG_SCHEMA",
    "ACCESS_SOURCE",
    "FRIENDSHIPS_SCHEMA",
    "FRIENDSHIP_SOURCE",
    "KEY_VALUE_SOURCE",
    "PROFILES_SCHEMA",
    "PROFILE_SOURCE",
    "classify_lines_by_delimiter",
    "classify_lines_by_int_field",
    "line_rejections",
    "lines_of",
    "load_access_log",
    "load_friendships",
    "load_input",
    "load_profiles",
    "parse_lines",
    "read_lines",
    "read_written_table",
    "scan_access_lines",
    "scan_access_log",
    "scan_friendship_lines",
    "scan_friendships",
    "scan_key_value",
    "scan_key_value_lines",
    "scan_mixed_records",
    "scan_profile_lines",
    "scan_profiles",
]
