"""Scalar column functions used by the warehouse builds and analyses.

All of them are compositions of built-in Spark expressions, so they run inside
whole-stage code generation and need no Python worker.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAS stores dates as a count of days since this day.
SAS_EPOCH = _dt.date(1960, 1, 1)
# Admitted-until values that mean "no date" although they have eight digits.
ADMITTED_UNTIL_SENTINELS = ("00000000", "12319999")

_MS_PER_HOUR = 3_600_000
_MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def region_suffix(region: Column | str) -> Column:
    """The region code without its first three characters: 'US-PA' gives 'PA', 'BR-U-A' gives 'U-A'."""
    return F.substring(_col(region), 4, 1 << 30)


def split_coordinate(text: Column | str, part: int) -> Column:
    """The ``part``-th comma-separated number of 'longitude, latitude' text, or NULL if not a number."""
    piece = F.trim(F.split_part(_col(text), F.lit(","), F.lit(part)))
    return piece.try_cast("double")


def signed_degrees(text: Column | str, positive: str) -> Column:
    """'12.50N' to 12.5: the last character is dropped; any letter but ``positive`` negates.

    Only the exact upper-case ``positive`` letter keeps the sign, so '12.50n'
    becomes -12.5.  NULL text, or a number part that does not parse, gives NULL.
    """
    c = _col(text)
    value = F.substring(c, F.lit(1), F.length(c) - 1).try_cast("double")
    return F.when(F.substring(c, -1, 1) == F.lit(positive), value).otherwise(-value)


def sas_date(days: Column | str) -> Column:
    """A SAS day count (days since 1960-01-01), truncated toward zero, as a date."""
    return F.date_add(F.lit(SAS_EPOCH), _col(days).cast("int"))


def compact_date(text: Column | str) -> Column:
    """'yyyyMMdd' text to a date; NULL or invalid text gives NULL."""
    c = _col(text)
    return F.when(c.rlike(r"^\d{8}$"), F.try_to_date(c, "yyyyMMdd"))


def trimmed_matches(text: Column | str, regex: str) -> Column:
    """True when the trimmed text matches ``regex``."""
    return F.trim(_col(text)).rlike(regex)


def guarded_date(text: Column | str, fmt: str = "MMddyyyy", sentinels=ADMITTED_UNTIL_SENTINELS) -> Column:
    """Eight-digit date text (after trimming) to a date.

    Text that is not eight digits, a sentinel such as '12319999', or an
    impossible calendar date gives NULL.
    """
    trimmed = F.trim(_col(text))
    ok = trimmed.rlike(r"^\d{8}$") & ~trimmed.isin(*sentinels)
    return F.when(ok, F.try_to_date(trimmed, fmt))


def epoch_hour_of_day(millis: Column | str) -> Column:
    """Hour of day 0-23 in UTC of an epoch-milliseconds value, independent of the session time zone."""
    return F.pmod(F.floor(_col(millis) / F.lit(_MS_PER_HOUR)), F.lit(24)).cast("int")


def epoch_day(millis: Column | str) -> Column:
    """UTC calendar day of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(_col(millis) / F.lit(_MS_PER_DAY)).cast("int"))


def flexible_timestamp(text: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' with an optional fraction, or a bare 'yyyy-MM-dd', to a local timestamp.

    The result is a ``timestamp_ntz`` so that years and months do not depend on
    the session time zone.  Any other text, or an impossible date, gives NULL.
    """
    c = _col(text)
    well_formed = c.rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,9})?)?$")
    return F.when(well_formed, c.try_cast("timestamp_ntz"))


def unicode_lower(text: Column | str) -> Column:
    """Lower case with full Unicode case mapping."""
    return F.lower(_col(text))
