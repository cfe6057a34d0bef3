"""Display text for dashboard tiles and alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_2dp(value: Column) -> Column:
    """Round half away from zero to two decimals, as an exact decimal."""
    return F.round(value.cast("decimal(38,10)"), 2).cast("decimal(38,2)")


def money_text(value: Column) -> Column:
    """'$1234.50', '-$3.25'; no thousands separator; null stays null."""
    r = rounded_2dp(value)
    return F.when(r < 0, F.concat(F.lit("-$"), F.abs(r).cast("string"))).otherwise(
        F.concat(F.lit("$"), r.cast("string"))
    )


def percent_text(value: Column) -> Column:
    """'12.35%'; null stays null."""
    return F.concat(rounded_2dp(value).cast("string"), F.lit("%"))
