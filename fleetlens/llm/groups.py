"""Grouping by columns that may be null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def group_key(*columns: str) -> Column:
    """One text that differs for different values of the columns, null being a value of its own."""
    return F.concat(*(F.coalesce(F.concat(F.length(F.col(c).cast("string")), F.lit(":"), F.col(c).cast("string")), F.lit("-"))
                      for c in columns))
