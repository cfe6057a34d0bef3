"""Alert checks as continuous streams: query-log and warehouse-event streams to an event log.

Each new qualifying query (or resize) yields one event. Streaming
de-duplication keeps the keys already alerted in the checkpointed state, so
a replayed batch or a restart adds no second event; every batch writes its
events to its own folder of the event log, so a replay rewrites the same
files. Event ids continue after the largest id of earlier batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.operators.ids import assign_dense_ids
from lakeops.operators.querylog import (
    LONG_RUNNING_TYPE,
    RESIZE_TYPE,
    completed_resizes,
    is_long_running,
    long_running_details,
    long_running_message,
    queries_mentioning,
    resize_details,
    resize_message,
)
from lakeops.session import new_work_dir, path_exists, read_parquet_or_empty, remove_own_folder
from lakeops.sources.tables import read_table, table_schema
from lakeops.streaming.feeds import _run, landing_stream


LONG_RUNNING_LOG_DDL = (
    "query_id string, event_id bigint, event_timestamp timestamp_ntz, event_type string, event_message string, "
    "event_details variant"
)
RESIZE_LOG_DDL = (
    "timestamp timestamp_ntz, warehouse_name string, query_id string, event_id bigint, "
    "event_timestamp timestamp_ntz, event_type string, event_message string, event_details variant"
)


def _max_id_before(spark: SparkSession, log_root: str, batch_id: int) -> int:
    if not path_exists(spark, log_root):
        return 0
    log = read_parquet_or_empty(spark, log_root, "event_id bigint, batch bigint")
    row = log.where(F.col("batch") < batch_id).agg(F.max("event_id")).first()
    return int(row[0] or 0)


def _write_events(events: DataFrame, log_root: str, batch_id: int) -> None:
    events.write.mode("overwrite").parquet(f"{log_root}/batch={batch_id}")


def read_stream_log(spark: SparkSession, log_root: str, ddl: str = LONG_RUNNING_LOG_DDL) -> DataFrame:
    """The event log written by a stream (the per-batch partition column is dropped)."""
    return read_parquet_or_empty(spark, log_root, ddl + ", batch bigint").drop("batch")


def run_long_running_stream(
    spark: SparkSession, log_folder: str, log_root: str, checkpoint: str, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append one long-running event per new qualifying query id."""
    rows = landing_stream(spark, log_folder, table_schema("query_log"), glob, max_files_per_trigger)
    fresh = rows.where(is_long_running() & F.col("query_id").isNotNull()).dropDuplicates(["query_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        start = _max_id_before(batch.sparkSession, log_root, batch_id)
        numbered = assign_dense_ids(batch, [F.col("query_id")], "event_id", start)
        _write_events(
            numbered.select(
                "query_id",
                "event_id",
                F.localtimestamp().alias("event_timestamp"),
                F.lit(LONG_RUNNING_TYPE).alias("event_type"),
                long_running_message(F.col("query_id")).alias("event_message"),
                long_running_details().alias("event_details"),
            ),
            log_root,
            batch_id,
        )

    _run(fresh.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def run_resize_stream(
    spark: SparkSession, events_folder: str, query_log: DataFrame, log_root: str, checkpoint: str,
    glob: str | None = None, max_files_per_trigger: int | None = None,
) -> None:
    """Append one event per new completed resize whose statement mentions xlarge (stream-static join).

    The static side, one row per query id whose text mentions xlarge, is
    computed once per run and stored beside the event log, so each
    micro-batch joins against that small table instead of re-scanning the
    whole query log.
    """
    statements = f"{log_root}_statements/{uuid.uuid4().hex[:12]}"
    queries_mentioning(query_log).write.parquet(statements)
    rows = landing_stream(spark, events_folder, table_schema("warehouse_events"), glob, max_files_per_trigger)
    matched = (
        completed_resizes(rows)
        .select("timestamp", "warehouse_name", "query_id")
        .join(spark.read.parquet(statements), "query_id")
        .dropDuplicates(["timestamp", "warehouse_name", "query_id"])
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        start = _max_id_before(batch.sparkSession, log_root, batch_id)
        numbered = assign_dense_ids(batch, [F.col("timestamp"), F.col("query_id"), F.col("warehouse_name")], "event_id", start)
        _write_events(
            numbered.select(
                "timestamp",
                "warehouse_name",
                "query_id",
                "event_id",
                F.localtimestamp().alias("event_timestamp"),
                F.lit(RESIZE_TYPE).alias("event_type"),
                resize_message(F.col("warehouse_name"), F.col("user_name")).alias("event_message"),
                resize_details().alias("event_details"),
            ),
            log_root,
            batch_id,
        )

    try:
        _run(matched.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    finally:
        remove_own_folder(spark, statements)


def stream_long_running_alerts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The event log after streaming the whole query log through the long-running check."""
    work = work or new_work_dir(spark, "stream-long-running")
    run_long_running_stream(spark, root, f"{work}/event_log", f"{work}/checkpoint", glob="query_log.parquet")
    return read_stream_log(spark, f"{work}/event_log", LONG_RUNNING_LOG_DDL)


def stream_resize_alerts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The event log after streaming all warehouse events through the resize check."""
    work = work or new_work_dir(spark, "stream-resize")
    run_resize_stream(
        spark, root, read_table(spark, root, "query_log"), f"{work}/event_log", f"{work}/checkpoint",
        glob="warehouse_events.parquet",
    )
    return read_stream_log(spark, f"{work}/event_log", RESIZE_LOG_DDL)
