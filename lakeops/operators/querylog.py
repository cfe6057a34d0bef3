"""Operators over a warehouse query log and its warehouse-event log.

The query log is exported in overlapping chunks: the same record can appear
twice, and a query seen while running reappears later with another status.
``latest_state`` reduces it to one row per query with an aggregate (not a
window), so partial aggregation collapses repeats map-side and a query id
holding many rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_RUNNING_TYPE = "long_running_query"
RESIZE_TYPE = "large_warehouse_resizing"
LONG_RUNNING_MS = 900_000

STATE_COLUMNS = [
    "query_id",
    "query_text",
    "query_type",
    "user_name",
    "warehouse_name",
    "execution_status",
    "error_code",
    "start_time",
    "end_time",
    "total_elapsed_time",
]

# Fields of a long-running event's detail object, in the order they are listed.
LONG_RUNNING_DETAIL_FIELDS = [
    "query_id",
    "query_type",
    "start_time",
    "user_name",
    "warehouse_name",
    "end_time",
    "total_elapsed_time",
    "execution_status",
    "error_code",
    "error_message",
]

# Preference among a query's rows, after finished ones: the longest run, then
# the greatest status, end time, text and start time; the remaining fields only
# make the choice deterministic when all of those tie.
PREFERENCE = [
    "total_elapsed_time",
    "execution_status",
    "end_time",
    "query_text",
    "start_time",
    "query_type",
    "user_name",
    "warehouse_name",
    "error_code",
    "error_message",
]


def latest_state(log: DataFrame, columns: Sequence[str] = (*STATE_COLUMNS, "error_message")) -> DataFrame:
    """One current row per non-null query id, with these columns.

    Preferences after the last of the columns only choose between rows that agree in all of them, so they aren't moved.
    """
    compared = max((PREFERENCE.index(c) + 1 for c in columns if c != "query_id"), default=0)
    best = (
        log.where(F.col("query_id").isNotNull())
        .groupBy("query_id")
        .agg(F.max(F.struct(F.col("end_time").isNotNull().alias("_has_end"), *PREFERENCE[:compared])).alias("s"))
    )
    return best.select(*[c if c == "query_id" else F.col(f"s.{c}").alias(c) for c in columns])


def ids_with_rows_between(log: DataFrame, lo: Column | None, hi: Column, lo_inclusive: bool = False) -> DataFrame:
    """Distinct query ids having a row whose start_time lies in (lo, hi]."""
    cond = F.col("start_time") <= hi
    if lo is not None:
        cond = cond & ((F.col("start_time") >= lo) if lo_inclusive else (F.col("start_time") > lo))
    return log.where(cond & F.col("query_id").isNotNull()).select("query_id").distinct()


def is_long_running(threshold_ms: int = LONG_RUNNING_MS) -> Column:
    """Unsuccessful (null status never qualifies) and over the time threshold."""
    return (F.col("execution_status") != "SUCCESS") & (F.col("total_elapsed_time") > threshold_ms)


def long_running_message(query_id: Column) -> Column:
    return F.concat(F.lit("Long running query ("), query_id, F.lit(") detected."))


def long_running_details() -> Column:
    return F.to_variant_object(F.struct(*[F.col(c) for c in LONG_RUNNING_DETAIL_FIELDS]))


def resize_message(warehouse: Column, user: Column) -> Column:
    """Null if either part is null (``concat`` propagates nulls)."""
    return F.concat(
        F.lit("Warehouse "), warehouse, F.lit(" has been resized by "), user, F.lit(" to XLARGE or higher.")
    )


def resize_details() -> Column:
    return F.to_variant_object(
        F.struct(
            F.col("query_id"),
            F.col("timestamp").alias("start_time"),
            F.col("user_name"),
            F.col("warehouse_name"),
        )
    )


def completed_resizes(events: DataFrame) -> DataFrame:
    return events.where(
        (F.col("event_reason") == "WAREHOUSE_RESIZE")
        & (F.col("event_name") == "RESIZE_WAREHOUSE")
        & (F.col("event_state") == "COMPLETED")
    )


def queries_mentioning(log: DataFrame, keyword: str = "xlarge") -> DataFrame:
    """One row per query id whose text, lower-cased, contains ``keyword``; carries its user.

    If matching rows of one id disagree on the user, the greatest name is kept.
    """
    return (
        log.where(F.col("query_id").isNotNull() & F.lower(F.col("query_text")).contains(keyword))
        .groupBy("query_id")
        .agg(F.max("user_name").alias("user_name"))
    )


def large_resizes(events: DataFrame, log: DataFrame, keyword: str = "xlarge") -> DataFrame:
    """Distinct completed resize events whose statement mentions ``keyword``, with the user."""
    matched = completed_resizes(events).select("timestamp", "warehouse_name", "query_id").join(
        queries_mentioning(log, keyword), "query_id"
    )
    return matched.select("timestamp", "warehouse_name", "query_id", "user_name").distinct()
