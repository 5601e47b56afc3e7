"""History of a table that arrives as complete lists: when each version of a row was valid."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_list(history: DataFrame | None, rows: DataFrame, on: datetime.date) -> DataFrame:
    """The history after the complete list ``rows`` of day ``on``; ``history`` is None before the first list.

    A row of the history is one distinct row of the lists with ``valid_from``,
    the day of the first list of an unbroken run that holds it, and
    ``valid_to``, the day of the next list, which lacks it (NULL while it is
    current).  NULLs are equal, repeated rows count once, and applying the
    latest list again changes nothing.  Lists come in order of their days.
    """
    day, columns = F.lit(on), rows.columns
    listed = rows.select("*", F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("__listed"))
    if history is not None:
        current = history.where(F.col("valid_to").isNull())
        listed = listed.unionByName(current.select(*columns, "valid_from", F.lit(False).alias("__listed")))
    merged = listed.groupBy(*columns).agg(
        F.coalesce(F.min("valid_from"), day).alias("valid_from"),
        F.when(~F.max("__listed"), day).alias("valid_to"),
    )
    return merged if history is None else merged.unionByName(history.where(F.col("valid_to").isNotNull()))
