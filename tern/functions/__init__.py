"""Column expressions: every function maps Columns to a Column and stays JVM-side."""

from tern.functions.columns import (
    compact_date,
    epoch_day,
    epoch_hour_of_day,
    flexible_timestamp,
    guarded_date,
    region_suffix,
    sas_date,
    signed_degrees,
    split_coordinate,
    trimmed_matches,
    unicode_lower,
)
from tern.functions.weblog import LOG_PATTERN, log_fields, log_instant, log_parts, parse_log_line

__all__ = [
    "LOG_PATTERN",
    "compact_date",
    "epoch_day",
    "epoch_hour_of_day",
    "flexible_timestamp",
    "guarded_date",
    "log_fields",
    "log_instant",
    "log_parts",
    "parse_log_line",
    "region_suffix",
    "sas_date",
    "signed_degrees",
    "split_coordinate",
    "trimmed_matches",
    "unicode_lower",
]
