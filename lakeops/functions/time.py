"""Time literals that mean the same in every session and process time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: dt.datetime | dt.date | str | None) -> Column:
    """A ``timestamp_ntz`` constant. It travels as text: a Python datetime would be shifted by the zones it passes."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text if text is None else str(text)).cast("timestamp_ntz")


def microseconds(column: str | Column) -> Column:
    """A ``timestamp_ntz`` as microseconds since 1970, for exact arithmetic."""
    return F.timestamp_diff("MICROSECOND", timestamp_literal("1970-01-01"), F.col(column) if isinstance(column, str) else column)


def from_microseconds(column: Column) -> Column:
    """The ``timestamp_ntz`` so many microseconds after 1970 began."""
    return F.timestamp_add("MICROSECOND", column, timestamp_literal("1970-01-01"))
