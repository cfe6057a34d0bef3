"""Query-log jobs: current state per query, scheduled alerts, run history, digests.

The scheduled checks mirror alert jobs that fire every N minutes: each run
looks at rows since the last successful run, appends one event per finding to
an event log with ids that continue after the log's maximum, and records its
run time as the next ``last_success``. The event log and the run state are
Parquet tables under a folder the caller passes (``log_root``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.operators.ids import assign_dense_ids
from lakeops.operators.querylog import (
    LONG_RUNNING_MS,
    completed_resizes,
    LONG_RUNNING_TYPE,
    RESIZE_TYPE,
    STATE_COLUMNS,
    ids_with_rows_between,
    is_long_running,
    large_resizes,
    latest_state,
    long_running_details,
    long_running_message,
    resize_details,
    resize_message,
)
from lakeops.operators.relational import join_bounded
from lakeops.session import new_work_dir, path_exists, read_parquet_or_empty, remove_own_folder
from lakeops.functions.time import timestamp_literal
from lakeops.sources.tables import read_table

EVENT_COLUMNS = ["event_id", "event_timestamp", "event_type", "event_message", "event_details"]
EVENT_LOG_DDL = (
    "event_id bigint, event_timestamp timestamp_ntz, event_type string, event_message string, "
    "event_details variant"
)


# --- operators -------------------------------------------------------------


def long_running_events(
    log: DataFrame, now, last_success=None, max_event_id: int = 0,
    threshold_ms: int = LONG_RUNNING_MS, lookback=dt.timedelta(hours=1), inclusive_start: bool = False,
) -> DataFrame:
    """Events of one scheduled long-running check at ``now``.

    The window is (max(now - lookback, last_success), now]; with
    ``inclusive_start`` a query starting exactly at the last success also
    counts (it then falls into two consecutive runs). Only ids with a row in
    the window are reduced to their state (the state's own start time must
    fall in the window, so no qualifying id is missed); the state decides.
    """
    hi = timestamp_literal(now)
    lookback_start = timestamp_literal(now - lookback)
    after_lookback = F.col("start_time") > lookback_start
    after_last = F.lit(True)
    if last_success is not None:
        after_last = (F.col("start_time") >= timestamp_literal(last_success)) if inclusive_start else (F.col("start_time") > timestamp_literal(last_success))
    in_window = after_lookback & after_last & (F.col("start_time") <= hi)
    candidates = log.where(in_window & F.col("query_id").isNotNull()).select("query_id").distinct()
    states = latest_state(log.join(candidates, "query_id", "left_semi"))
    found = states.where(is_long_running(threshold_ms) & in_window)
    numbered = assign_dense_ids(found, [F.col("start_time"), F.col("query_id")], "event_id", max_event_id)
    return numbered.select(
        "event_id",
        hi.alias("event_timestamp"),
        F.lit(LONG_RUNNING_TYPE).alias("event_type"),
        long_running_message(F.col("query_id")).alias("event_message"),
        long_running_details().alias("event_details"),
    )


def resize_events(events: DataFrame, log: DataFrame, now, last_success=None, max_event_id: int = 0) -> DataFrame:
    """Events of one scheduled large-resize check at ``now``."""
    window = F.col("timestamp") <= timestamp_literal(now)
    if last_success is not None:
        window = window & (F.col("timestamp") > timestamp_literal(last_success))
    found = large_resizes(events.where(window), log)
    numbered = assign_dense_ids(
        found, [F.col("timestamp"), F.col("query_id"), F.col("warehouse_name"), F.col("user_name")],
        "event_id", max_event_id,
    )
    return numbered.select(
        "event_id",
        timestamp_literal(now).alias("event_timestamp"),
        F.lit(RESIZE_TYPE).alias("event_type"),
        resize_message(F.col("warehouse_name"), F.col("user_name")).alias("event_message"),
        resize_details().alias("event_details"),
    )


def backfilled_long_running(
    log: DataFrame, t0, runs: int, every=dt.timedelta(minutes=30),
    threshold_ms: int = LONG_RUNNING_MS, lookback=dt.timedelta(hours=1),
) -> DataFrame:
    """The event log that ``runs`` scheduled checks from ``t0`` would have written.

    Run r fires at t0 + r*every with last_success = the previous run, so a
    qualifying query is logged once, by the first run at or after its start.
    Computing that run directly replaces ``runs`` separate jobs by one pass.
    Adds ``run_no`` (1-based) beside the event columns.
    """
    step_us = int(every.total_seconds() * 1_000_000)
    t1 = t0 + every * runs
    candidates = ids_with_rows_between(log, timestamp_literal(t0), timestamp_literal(t1))
    states = latest_state(log.join(candidates, "query_id", "left_semi")).where(
        is_long_running(threshold_ms) & (F.col("start_time") > timestamp_literal(t0)) & (F.col("start_time") <= timestamp_literal(t1))
    )
    offset = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '{t0.isoformat(sep=' ')}', start_time)")
    run_no = F.ceil(offset / F.lit(step_us)).cast("bigint")
    timed = states.withColumn("run_no", run_no).withColumn(
        "event_timestamp", F.expr(f"timestampadd(MICROSECOND, run_no * {step_us}, TIMESTAMP_NTZ '{t0.isoformat(sep=' ')}')")
    ).where(F.col("start_time") > F.col("event_timestamp") - F.expr(f"INTERVAL {int(lookback.total_seconds())} SECONDS"))
    numbered = assign_dense_ids(timed, [F.col("run_no"), F.col("start_time"), F.col("query_id")], "event_id", 0)
    return numbered.select(
        "event_id",
        "event_timestamp",
        F.lit(LONG_RUNNING_TYPE).alias("event_type"),
        long_running_message(F.col("query_id")).alias("event_message"),
        long_running_details().alias("event_details"),
        "run_no",
    )


def history_page(log: DataFrame, since, until, n: int = 10) -> DataFrame:
    """First ``n`` runs with since <= start_time < until, in start order, ranked 1..n."""
    order = [
        F.col("start_time").asc(),
        F.col("query_id").asc_nulls_first(),
        F.col("total_elapsed_time").desc_nulls_last(),
        F.col("execution_status").asc_nulls_first(),
        F.col("end_time").asc_nulls_first(),
        F.col("warehouse_name").asc_nulls_first(),
        F.col("user_name").asc_nulls_first(),
    ]
    cols = ["query_id", "start_time", "end_time", "execution_status", "total_elapsed_time", "warehouse_name", "user_name"]
    rows = log.where((F.col("start_time") >= timestamp_literal(since)) & (F.col("start_time") < timestamp_literal(until))).select(*cols)
    top = rows.orderBy(*order).limit(n)  # distributed top-n; the window below sees n rows
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), *cols)


# --- event-log table -------------------------------------------------------


def _run_tag(now) -> str:
    return f"{now:%Y%m%dT%H%M%S%f}"


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """The event log's rows (the per-run partition column is dropped)."""
    return read_parquet_or_empty(spark, path, EVENT_LOG_DDL).select(*EVENT_COLUMNS)


def max_event_id(spark: SparkSession, path: str, without_run: str | None = None) -> int:
    """Largest id in the event log (leaving out the run ``without_run``), 0 when empty (one aggregate row)."""
    if not path_exists(spark, path):
        return 0
    log = read_parquet_or_empty(spark, path, EVENT_LOG_DDL + ", run string")
    if without_run is not None:
        log = log.where(F.col("run").cast("string") != F.lit(without_run))
    return int(log.agg(F.max("event_id")).first()[0] or 0)


def read_last_success(spark: SparkSession, state_path: str, before=None):
    if not path_exists(spark, state_path):
        return None
    state = spark.read.parquet(state_path)
    if before is not None:
        state = state.where(F.col("last_success") < timestamp_literal(before))
    return state.agg(F.max("last_success")).first()[0]


def record_run(spark: SparkSession, state_path: str, now) -> None:
    spark.createDataFrame([(now,)], "last_success timestamp_ntz").write.mode("append").parquet(state_path)


def run_scheduled_check(spark: SparkSession, log_root: str, compute, now, check: str = "check") -> int:
    """One scheduled run: compute events, append them, record ``now`` as the last success.

    ``compute(last_success, max_event_id)`` returns the run's events. Several
    checks may share one log: each has its own last success, and each of its
    runs owns the partition ``run=<check>-<now>``. Running the latest scheduled
    time again (after a failure between the append and the record) rewrites
    that partition with the same ids; an older one gets new ids, so none is used
    twice. Checks of one log run one after another. When nothing qualifies no
    partition is written. Returns the number of events.
    """
    log_path, state_path = f"{log_root}/event_log", f"{log_root}/run_state/{check}"
    tag = f"{check}-{_run_tag(now)}"
    events = compute(read_last_success(spark, state_path, before=now), max_event_id(spark, log_path, tag))
    staged_path = f"{log_root}/_runs/{tag}-{uuid.uuid4().hex[:12]}"
    written = Observation(f"run_{tag}".replace("-", "_"))
    events.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(staged_path)
    appended = int(written.get["rows"])
    if appended:
        spark.read.parquet(staged_path).write.mode("overwrite").parquet(f"{log_path}/run={tag}")
    remove_own_folder(spark, staged_path)
    record_run(spark, state_path, now)
    return appended


# --- jobs ------------------------------------------------------------------


def query_state_latest(spark: SparkSession, root: str) -> DataFrame:
    """The query log reduced to one current row per query."""
    return latest_state(read_table(spark, root, "query_log"), STATE_COLUMNS)


#: Names of the scheduled checks in a shared event log.
LONG_RUNNING, RESIZE = "long-running", "resize"
DEFAULT_NOW = dt.datetime(2023, 7, 20, 12, 0, 0)
DEFAULT_LAST = dt.datetime(2023, 7, 20, 11, 30, 0)


def _seeded_log_root(spark: SparkSession, check: str, last_success) -> str:
    log_root = new_work_dir(spark, check)
    if last_success is not None:
        record_run(spark, f"{log_root}/run_state/{check}", last_success)
    return log_root


def long_running_query_alert(
    spark: SparkSession, root: str, now=DEFAULT_NOW, last_success=DEFAULT_LAST, log_root: str | None = None
) -> DataFrame:
    """Run the long-running-query check once and return the event log it appended to."""
    log = read_table(spark, root, "query_log")
    log_root = log_root or _seeded_log_root(spark, LONG_RUNNING, last_success)
    run_scheduled_check(
        spark, log_root, lambda last, max_id: long_running_events(log, now, last, max_id), now, LONG_RUNNING
    )
    return read_event_log(spark, f"{log_root}/event_log")


def warehouse_resize_alert(
    spark: SparkSession, root: str, now=dt.datetime(2023, 7, 31, 23, 59, 59), last_success=None,
    log_root: str | None = None,
) -> DataFrame:
    """Run the large-resize check once and return the event log it appended to."""
    log = read_table(spark, root, "query_log")
    events = read_table(spark, root, "warehouse_events")
    log_root = log_root or _seeded_log_root(spark, RESIZE, last_success)
    run_scheduled_check(
        spark, log_root, lambda last, max_id: resize_events(events, log, now, last, max_id), now, RESIZE
    )
    return read_event_log(spark, f"{log_root}/event_log")


def long_running_alert_backfill(
    spark: SparkSession, root: str, t0=dt.datetime(2023, 7, 10), runs: int = 336, log_root: str | None = None
) -> DataFrame:
    """Replay the 30-minute check over a past period into a fresh event log.

    Each run's events land as their own partition of the event log (one
    append per run) and the last run time is kept as the next last_success.
    A log that already holds events is refused.
    """
    log_root = log_root or new_work_dir(spark, "long-running-backfill")
    if max_event_id(spark, f"{log_root}/event_log"):
        raise ValueError(f"the event log under {log_root} is not empty; a backfill starts a new one")
    events = backfilled_long_running(read_table(spark, root, "query_log"), t0, runs)
    tagged = events.withColumn("run", F.concat(F.lit(f"{LONG_RUNNING}-"), F.date_format("event_timestamp", "yyyyMMdd'T'HHmmssSSSSSS"))).drop("run_no")
    tagged.write.mode("overwrite").partitionBy("run").parquet(f"{log_root}/event_log")
    record_run(spark, f"{log_root}/run_state/{LONG_RUNNING}", t0 + dt.timedelta(minutes=30) * runs)
    return read_event_log(spark, f"{log_root}/event_log")


def query_history_page(
    spark: SparkSession, root: str, since=dt.datetime(2023, 7, 10), until=dt.datetime(2023, 7, 11), n: int = 10
) -> DataFrame:
    """Scheduled-job style history: the first n runs of a period."""
    return history_page(read_table(spark, root, "query_log"), since, until, n)


def failed_queries_by_user(
    spark: SparkSession, root: str, since=dt.datetime(2023, 7, 1), until=dt.datetime(2023, 8, 1)
) -> DataFrame:
    """Failed queries per user and error code over a period, judged by each query's current state."""
    log = read_table(spark, root, "query_log")
    candidates = ids_with_rows_between(log, timestamp_literal(since), timestamp_literal(until), lo_inclusive=True)
    states = latest_state(log.join(candidates, "query_id", "left_semi")).where(
        F.col("execution_status").startswith("FAILED")
        & (F.col("start_time") >= timestamp_literal(since))
        & (F.col("start_time") < timestamp_literal(until))
    )
    return states.groupBy("user_name", "error_code").agg(
        F.count(F.lit(1)).alias("failed_queries"),
        F.sum("total_elapsed_time").alias("total_elapsed_ms"),
        F.min("start_time").alias("first_failure"),
        F.max("start_time").alias("last_failure"),
    )


def hourly_load(log: DataFrame, since, until) -> DataFrame:
    """Per warehouse and start hour: queries, failures, unfinished and long-running ones, elapsed time.

    Each query counts once, by its current state, in the hour it started
    (since <= start_time < until); queries without a warehouse are left out.
    The per-hour aggregation combines map-side, so a busy warehouse is
    reduced to one row per hour and task before the shuffle.
    """
    candidates = ids_with_rows_between(log, timestamp_literal(since), timestamp_literal(until), lo_inclusive=True)
    states = latest_state(log.join(candidates, "query_id", "left_semi")).where(
        F.col("warehouse_name").isNotNull() & (F.col("start_time") >= timestamp_literal(since)) & (F.col("start_time") < timestamp_literal(until))
    )
    return states.groupBy("warehouse_name", F.date_trunc("hour", "start_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if(F.col("execution_status").startswith("FAILED")).alias("failed"),
        F.count_if(F.col("execution_status").isin("RUNNING", "QUEUED")).alias("unfinished"),
        F.count_if(is_long_running()).alias("long_running"),
        F.sum("total_elapsed_time").alias("total_elapsed_ms"),
        F.max("total_elapsed_time").alias("max_elapsed_ms"),
    )


def warehouse_hourly_load(
    spark: SparkSession, root: str, since=dt.datetime(2023, 7, 1), until=dt.datetime(2023, 8, 1)
) -> DataFrame:
    """Warehouse load per hour, beside the alerts: how busy each warehouse was and how much of it failed."""
    return hourly_load(read_table(spark, root, "query_log"), since, until)

def unattributed_resizes(events: DataFrame, log: DataFrame) -> DataFrame:
    """Completed resizes that no logged statement explains (repeated event rows once).

    ``NO_STATEMENT_ID`` when the event carries no query id,
    ``STATEMENT_NOT_LOGGED`` when its id has no row in the query log. The
    resize alerts cannot see either kind. The query log is only semi-joined
    against the resize ids (broadcast after a bounded count), so the log is
    scanned for one column and never shuffled for this.
    """
    resizes = completed_resizes(events).select("timestamp", "warehouse_name", "query_id").distinct()
    ids = resizes.where(F.col("query_id").isNotNull()).select("query_id").distinct()
    logged = join_bounded(log.select("query_id"), ids, "query_id", "left_semi").distinct()
    found = resizes.join(logged.withColumn("_logged", F.lit(True)), "query_id", "left")
    return found.where(F.col("_logged").isNull()).select(
        "timestamp",
        "warehouse_name",
        "query_id",
        F.when(F.col("query_id").isNull(), "NO_STATEMENT_ID").otherwise("STATEMENT_NOT_LOGGED").alias("reason"),
    )


def unattributed_warehouse_resizes(spark: SparkSession, root: str) -> DataFrame:
    """Resize audit: completed warehouse resizes whose statement is missing, which the resize alert cannot report."""
    return unattributed_resizes(read_table(spark, root, "warehouse_events"), read_table(spark, root, "query_log"))

def duplicate_exports(log: DataFrame) -> DataFrame:
    """Query-log records exported more than once, identical in every column, with their copy count.

    One aggregation over all columns; map-side partial aggregation collapses
    copies before the shuffle.
    """
    return (
        log.groupBy(*log.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("query_id", "execution_status", "start_time", "end_time", "total_elapsed_time", "copies")
    )


def query_log_duplicate_exports(spark: SparkSession, root: str) -> DataFrame:
    """Export QA: records that overlapping exports delivered more than once."""
    return duplicate_exports(read_table(spark, root, "query_log"))


def warehouse_resize_counts(spark: SparkSession, root: str) -> DataFrame:
    """Completed resizes per warehouse and day (repeated event rows count once)."""
    events = completed_resizes(read_table(spark, root, "warehouse_events"))
    distinct = events.select("timestamp", "warehouse_name", "query_id").distinct()
    return distinct.groupBy("warehouse_name", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("resizes"),
        F.count("query_id").alias("resizes_with_statement"),
    )


# --- reference SQL (DuckDB) for the default parameters ------------------------

_STATE_SQL = """
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY
      (end_time IS NOT NULL) DESC, total_elapsed_time DESC NULLS LAST, execution_status DESC NULLS LAST,
      end_time DESC NULLS LAST, query_text DESC NULLS LAST, start_time DESC NULLS LAST,
      query_type DESC NULLS LAST, user_name DESC NULLS LAST, warehouse_name DESC NULLS LAST,
      error_code DESC NULLS LAST, error_message DESC NULLS LAST) AS rn
  FROM query_log WHERE query_id IS NOT NULL) WHERE rn = 1
"""

QUERY_STATE_LATEST_SQL = f"""
SELECT query_id, query_text, query_type, user_name, warehouse_name, execution_status, error_code,
       start_time, end_time, total_elapsed_time
FROM ({_STATE_SQL})
"""

QUERY_HISTORY_PAGE_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY start_time, query_id NULLS FIRST, total_elapsed_time DESC NULLS LAST,
                          execution_status NULLS FIRST, end_time NULLS FIRST, warehouse_name NULLS FIRST,
                          user_name NULLS FIRST)::BIGINT AS rank,
       query_id, start_time, end_time, execution_status, total_elapsed_time, warehouse_name, user_name
FROM query_log
WHERE start_time >= TIMESTAMP '2023-07-10 00:00:00' AND start_time < TIMESTAMP '2023-07-11 00:00:00'
ORDER BY rank LIMIT 10
"""


# --- dense ids on append ---------------------------------------------------


def append_numbered(
    spark: SparkSession, table_path: str, new_rows: DataFrame, order_by, id_col: str = "event_id", step: int = 1
) -> int:
    """Append rows with ids continuing after the table's current maximum (0 when empty), ``step`` apart.

    Earlier rows are not rewritten. Returns the first id given out.
    """
    start = 0
    if path_exists(spark, table_path):
        start = int(spark.read.parquet(table_path).agg(F.max(id_col)).first()[0] or 0)
    table_cols = spark.read.parquet(table_path).columns if path_exists(spark, table_path) else None
    numbered = assign_dense_ids(new_rows, order_by, id_col, start, step)
    if table_cols:
        numbered = numbered.select(*table_cols)
    numbered.write.mode("append").parquet(table_path)
    return start + step


# --- digest ----------------------------------------------------------------

DEFAULT_RECIPIENTS = [
    ("long_running_query", "ops_channel", "ops@example.test"),
    ("large_warehouse_resizing", "ops_channel", "ops@example.test"),
    ("large_warehouse_resizing", "ops_channel", "ops@example.test"),
]
RECIPIENTS_DDL = "event_type string, notification_integration string, recipients_email string"


def combined_event_log(log: DataFrame, warehouse_events: DataFrame) -> DataFrame:
    """Both alert streams' events in batch form, numbered densely from 1.

    Long-running events are timed by the query's (earliest qualifying) start
    time, resize events by the resize time. Ids follow event type, query id,
    resize time and warehouse, nulls first.
    """
    lr = (
        log.where(is_long_running() & F.col("query_id").isNotNull())
        .groupBy("query_id")
        .agg(F.min("start_time").alias("event_timestamp"))
        .select(
            F.lit(LONG_RUNNING_TYPE).alias("event_type"),
            "query_id",
            F.lit(None).cast("timestamp_ntz").alias("resize_time"),
            F.lit(None).cast("string").alias("warehouse_name"),
            F.lit(None).cast("string").alias("user_name"),
            "event_timestamp",
            long_running_message(F.col("query_id")).alias("event_message"),
        )
    )
    rs = large_resizes(warehouse_events, log).select(
        F.lit(RESIZE_TYPE).alias("event_type"),
        "query_id",
        F.col("timestamp").alias("resize_time"),
        "warehouse_name",
        "user_name",
        F.col("timestamp").alias("event_timestamp"),
        resize_message(F.col("warehouse_name"), F.col("user_name")).alias("event_message"),
    )
    order = [F.col(c).asc_nulls_first() for c in ["event_type", "query_id", "resize_time", "warehouse_name", "user_name"]]
    return assign_dense_ids(lr.unionByName(rs), order, "event_id", 0)


def digest_messages(events: DataFrame, recipients: DataFrame, *runs: str) -> DataFrame:
    """One message per (event type, channel) with recipients and events, and per run if columns tell runs apart.

    The body concatenates 'Event ID:<id> -> <message>' lines in id order,
    skipping null messages; types without recipients are dropped.
    """
    to = recipients.groupBy("event_type", "notification_integration").agg(
        F.array_join(F.sort_array(F.collect_set("recipients_email")), ",").alias("recipients_email")
    )
    line = F.concat(F.lit("Event ID:"), F.col("event_id").cast("string"), F.lit(" -> "), F.col("event_message"), F.lit("\n"))
    bodies = events.withColumn("line", line).groupBy(*runs, "event_type").agg(
        F.expr("listagg(line, '') WITHIN GROUP (ORDER BY event_id)").alias("email_body")
    )
    return to.join(bodies, "event_type").select(
        *runs,
        F.col("event_type").alias("email_subject"),
        "notification_integration",
        "recipients_email",
        F.coalesce(F.col("email_body"), F.lit("")).alias("email_body"),
    )


def digest(event_log: DataFrame, recipients: DataFrame, since) -> DataFrame:
    """The messages about all events after ``since``."""
    return digest_messages(event_log.where(F.col("event_timestamp") > timestamp_literal(since)), recipients)


def alert_digest(
    spark: SparkSession, root: str, recipients=DEFAULT_RECIPIENTS, since=dt.datetime(2023, 7, 31),
    out_root: str | None = None,
) -> DataFrame:
    """Hourly digest rows, written to a table for the mail sender and read back."""
    events = combined_event_log(read_table(spark, root, "query_log"), read_table(spark, root, "warehouse_events"))
    rows = digest(events, spark.createDataFrame(list(recipients), RECIPIENTS_DDL), since)
    out = f"{out_root or new_work_dir(spark, 'alert-digest')}/digest"
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


ALERT_DIGEST_SQL = """
WITH lr AS (
  SELECT 'long_running_query' AS event_type, query_id, NULL::TIMESTAMP AS resize_time, NULL::VARCHAR AS warehouse_name,
         NULL::VARCHAR AS user_name, MIN(start_time) AS event_timestamp,
         'Long running query (' || query_id || ') detected.' AS event_message
  FROM query_log WHERE execution_status <> 'SUCCESS' AND total_elapsed_time > 900000 AND query_id IS NOT NULL
  GROUP BY query_id),
q AS (SELECT query_id, MAX(user_name) AS user_name FROM query_log
      WHERE query_id IS NOT NULL AND contains(lower(query_text), 'xlarge') GROUP BY query_id),
rs AS (SELECT DISTINCT e.timestamp, e.warehouse_name, e.query_id, q.user_name FROM warehouse_events e
       JOIN q ON e.query_id = q.query_id
       WHERE e.event_reason = 'WAREHOUSE_RESIZE' AND e.event_name = 'RESIZE_WAREHOUSE' AND e.event_state = 'COMPLETED'),
r AS (SELECT 'large_warehouse_resizing' AS event_type, query_id, timestamp AS resize_time, warehouse_name, user_name,
             timestamp AS event_timestamp,
             'Warehouse ' || warehouse_name || ' has been resized by ' || user_name || ' to XLARGE or higher.' AS event_message
      FROM rs),
ev AS (SELECT *, ROW_NUMBER() OVER (ORDER BY event_type NULLS FIRST, query_id NULLS FIRST, resize_time NULLS FIRST,
                                     warehouse_name NULLS FIRST, user_name NULLS FIRST) AS event_id
       FROM (SELECT * FROM lr UNION ALL SELECT * FROM r)),
rec AS (SELECT * FROM (VALUES ('long_running_query', 'ops_channel', 'ops@example.test'),
                              ('large_warehouse_resizing', 'ops_channel', 'ops@example.test'),
                              ('large_warehouse_resizing', 'ops_channel', 'ops@example.test'))
        AS t(event_type, notification_integration, recipients_email)),
tos AS (SELECT event_type, notification_integration,
               string_agg(DISTINCT recipients_email, ',' ORDER BY recipients_email) AS recipients_email
        FROM rec GROUP BY 1, 2),
bodies AS (SELECT event_type,
                  string_agg('Event ID:' || event_id || ' -> ' || event_message || chr(10), '' ORDER BY event_id) AS email_body
           FROM ev WHERE event_timestamp > TIMESTAMP '2023-07-31 00:00:00' GROUP BY 1)
SELECT tos.event_type AS email_subject, notification_integration, recipients_email, COALESCE(email_body, '') AS email_body
FROM tos JOIN bodies ON tos.event_type = bodies.event_type
"""

FAILED_QUERIES_BY_USER_SQL = f"""
SELECT user_name, error_code, COUNT(*) AS failed_queries, SUM(total_elapsed_time)::BIGINT AS total_elapsed_ms,
       MIN(start_time) AS first_failure, MAX(start_time) AS last_failure
FROM ({_STATE_SQL})
WHERE starts_with(execution_status, 'FAILED') AND start_time >= TIMESTAMP '2023-07-01 00:00:00'
  AND start_time < TIMESTAMP '2023-08-01 00:00:00'
GROUP BY 1, 2
"""

WAREHOUSE_RESIZE_COUNTS_SQL = """
SELECT warehouse_name, CAST(timestamp AS DATE) AS day, COUNT(*) AS resizes, COUNT(query_id) AS resizes_with_statement
FROM (SELECT DISTINCT timestamp, warehouse_name, query_id FROM warehouse_events
      WHERE event_reason = 'WAREHOUSE_RESIZE' AND event_name = 'RESIZE_WAREHOUSE' AND event_state = 'COMPLETED')
GROUP BY 1, 2
"""

QUERY_LOG_DUPLICATE_EXPORTS_SQL = """
SELECT query_id, execution_status, start_time, end_time, total_elapsed_time, copies FROM (
  SELECT query_id, execution_status, start_time, end_time, total_elapsed_time, COUNT(*) AS copies
  FROM query_log
  GROUP BY query_id, query_text, database_name, schema_name, query_type, user_name, role_name, warehouse_name,
           warehouse_size, execution_status, error_code, error_message, start_time, end_time, total_elapsed_time,
           bytes_scanned, rows_produced) q
WHERE copies > 1
"""

WAREHOUSE_HOURLY_LOAD_SQL = f"""
SELECT warehouse_name, date_trunc('hour', start_time) AS hour, COUNT(*) AS queries,
       COUNT(*) FILTER (WHERE starts_with(execution_status, 'FAILED')) AS failed,
       COUNT(*) FILTER (WHERE execution_status IN ('RUNNING', 'QUEUED')) AS unfinished,
       COUNT(*) FILTER (WHERE execution_status <> 'SUCCESS' AND total_elapsed_time > 900000) AS long_running,
       SUM(total_elapsed_time)::BIGINT AS total_elapsed_ms, MAX(total_elapsed_time) AS max_elapsed_ms
FROM ({_STATE_SQL})
WHERE warehouse_name IS NOT NULL AND start_time >= TIMESTAMP '2023-07-01 00:00:00'
  AND start_time < TIMESTAMP '2023-08-01 00:00:00'
GROUP BY 1, 2
"""

UNATTRIBUTED_WAREHOUSE_RESIZES_SQL = """
SELECT r.timestamp, r.warehouse_name, r.query_id,
       CASE WHEN r.query_id IS NULL THEN 'NO_STATEMENT_ID' ELSE 'STATEMENT_NOT_LOGGED' END AS reason
FROM (SELECT DISTINCT timestamp, warehouse_name, query_id FROM warehouse_events
      WHERE event_reason = 'WAREHOUSE_RESIZE' AND event_name = 'RESIZE_WAREHOUSE' AND event_state = 'COMPLETED') r
WHERE r.query_id IS NULL OR r.query_id NOT IN (SELECT query_id FROM query_log WHERE query_id IS NOT NULL)
"""
