"""Date parts of an occurrence time, read as wall-clock time (TIMESTAMP_NTZ, no zone shift)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PARTS = ("day", "month", "year", "hour", "minute", "second")


def date_part_columns(ts: Column, parts=DATE_PARTS) -> list[Column]:
    """Integer columns for the requested parts of ``ts``; null when ``ts`` is null."""
    makers = {
        "day": F.dayofmonth,
        "month": F.month,
        "year": F.year,
        "hour": F.hour,
        "minute": F.minute,
        "second": lambda c: F.floor(F.second(c)),
    }
    return [makers[p](ts).cast("int").alias(p) for p in parts]
