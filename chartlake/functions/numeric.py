"""Unit conversions done in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_minutes(ms) -> Column:
    """Milliseconds to minutes, rounded half away from zero to hundredths.

    The division is decimal, so 128,100 ms gives exactly 2.135 and rounds to
    2.14, where a binary double could fall either side of the tie.
    """
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.round(ms.cast("decimal(20,0)") / F.lit(60000), 2).cast("double")


def duration_hundredths(ms) -> Column:
    """The rounded minutes as a whole number of hundredths, for exact sums."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return (F.round(ms.cast("decimal(20,0)") / F.lit(600), 0)).cast("bigint")
