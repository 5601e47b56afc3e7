"""Parsing of Common Log Format lines with built-in regular-expression functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common Log Format: host identd user [time offset] "method endpoint protocol" status size.
# Anchored at the start only; text after the size is ignored.
LOG_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)'

LOG_FIELDS = (
    "host",
    "client_identd",
    "user_id",
    "date_time",
    "method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
)

# Text timestamp of a log line, e.g. 02/Mar/2024:10:00:01 -0400.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


# Every matching line holds a closing quote, a blank, three digits and a
# blank; a line without that cannot match and skips the full pattern, whose
# backtracking on long truncated lines is the costly case.
_NECESSARY = r'" \d{3} '

# Joins the nine groups in one rewritten string.  No group can contain two
# line breaks in a row: eight are runs of non-blank characters, and the
# time's single blank lies between a date and an offset.
_GROUP_SEPARATOR = "\n\n"


def log_parts(line: Column | str) -> Column:
    """The nine groups of a log line as an array, or NULL when the line does not match.

    The pattern runs twice per line (a match test and one rewrite of the line
    into its groups), which matters for very long request lines.  Project this
    column on its own and take the fields from it with ``log_fields``, so the
    rewrite is not repeated for every field.
    """
    value = F.col(line) if isinstance(line, str) else line
    rewrite = _GROUP_SEPARATOR.join(f"${i}" for i in range(1, len(LOG_FIELDS) + 1))
    parts = F.split(F.regexp_replace(value, LOG_PATTERN + "(?s:.*)", rewrite), _GROUP_SEPARATOR, -1)
    return F.when(value.rlike(_NECESSARY) & value.rlike(LOG_PATTERN), parts)


def log_fields(parts: Column | str) -> list[Column]:
    """The nine typed fields from ``log_parts``: ``response_code`` an int, ``content_size`` a bigint.

    A size of '-' means 0; any other size that is not a number gives NULL.
    """
    arr = F.col(parts) if isinstance(parts, str) else parts

    def group(i: int) -> Column:
        return F.get(arr, i - 1)

    size = group(9)
    content_size = F.when(size == "-", F.lit(0).cast("bigint")).otherwise(
        F.when(size.rlike(r"^\d+$"), size.try_cast("bigint"))
    )
    columns = [group(i + 1).alias(name) for i, name in enumerate(LOG_FIELDS[:7])]
    columns.append(group(8).cast("int").alias("response_code"))
    columns.append(content_size.alias("content_size"))
    return columns


def parse_log_line(line: Column | str) -> list[Column]:
    """Nine columns split from one log line; a line that does not match gives nine NULLs."""
    return log_fields(log_parts(line))


def log_instant(date_time: Column | str) -> Column:
    """The instant of a log timestamp with its UTC offset; invalid text gives NULL."""
    c = F.col(date_time) if isinstance(date_time, str) else date_time
    return F.try_to_timestamp(c, F.lit(LOG_TIME_FORMAT))
