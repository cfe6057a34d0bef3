"""Alerts on their own schedules that share one event log, the digest that mails it, and the history of their runs.

A store is a folder with three tables. ``runs`` has one row for each scheduled run of a check or of the digest, also for
runs that found nothing, with the number of new events. ``event_log`` and ``messages`` hold what the runs wrote, in
batches. A batch counts only once its runs are recorded, so a job that dies half-way leaves nothing behind, and its
next attempt starts from the last recorded run.

A call catches up: it makes every run that has come due since the last one. All due runs of a period are computed in one
pass, each finding assigned to the run that would have found it, so a month of half-hourly runs costs one job. Calls on
one store follow each other; one that finds its runs already recorded by another commits nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.functions.time import from_microseconds, microseconds, timestamp_literal
from lakeops.operators.ids import assign_dense_ids
from lakeops.operators.querylog import (
    LONG_RUNNING_TYPE,
    RESIZE_TYPE,
    ids_with_rows_between,
    is_long_running,
    large_resizes,
    latest_state,
    long_running_details,
    long_running_message,
    resize_details,
    resize_message,
)
from lakeops.operators.relational import exists_gate, not_exists_gate
from lakeops.plans.querylog import DEFAULT_RECIPIENTS, EVENT_COLUMNS, EVENT_LOG_DDL, RECIPIENTS_DDL, digest_messages
from lakeops.session import new_work_dir, read_parquet_or_empty
from lakeops.sources.tables import read_table

RUNS_DDL = "alert_name string, scheduled_time timestamp_ntz, last_success timestamp_ntz, new_events bigint, batch string"
MESSAGES_DDL = "sent_at timestamp_ntz, email_subject string, notification_integration string, recipients_email string, email_body string"
MESSAGE_COLUMNS = ["sent_at", "email_subject", "notification_integration", "recipients_email", "email_body"]
DIGEST = "event_digest"
SINCE, UNTIL = dt.datetime(2023, 7, 1), dt.datetime(2023, 8, 1)


class Due(NamedTuple):
    """The runs of one alert that have come due: ``count`` of them, ``every`` apart, the first that much after ``last``."""

    name: str
    last: dt.datetime
    every: dt.timedelta
    count: int

    @property
    def final(self) -> dt.datetime:
        return self.last + self.every * self.count

    def run_of(self, moment: Column) -> Column:
        """The first run at or after a moment."""
        last, step = microseconds(timestamp_literal(self.last)), self.every // dt.timedelta(microseconds=1)
        return from_microseconds(last + F.ceil((microseconds(moment) - last) / F.lit(step)) * F.lit(step))

    def missed(self, moment: Column) -> Column:
        """Whether a moment falls after the last run and up to the final one that is due."""
        return (moment > timestamp_literal(self.last)) & (moment <= timestamp_literal(self.final))


def long_running_since(log: DataFrame, warehouse_events: DataFrame, due: Due) -> DataFrame:
    """Unsuccessful queries over the time limit that started in the due period, each once by its current state."""
    started = F.col("start_time")
    candidates = ids_with_rows_between(log, timestamp_literal(due.last), timestamp_literal(due.final))
    states = latest_state(log.join(candidates, "query_id", "left_semi")).where(is_long_running() & due.missed(started))
    return states.select(
        "start_time", "query_id", "warehouse_name", due.run_of(started).alias("event_timestamp"), F.lit(LONG_RUNNING_TYPE).alias("event_type"),
        long_running_message(F.col("query_id")).alias("event_message"), long_running_details().alias("event_details"),
    )


def resizes_since(log: DataFrame, warehouse_events: DataFrame, due: Due) -> DataFrame:
    """Completed resizes to a large size in the due period."""
    at = F.col("timestamp")
    return large_resizes(warehouse_events.where(due.missed(at)), log).select(
        at.alias("start_time"), "query_id", "warehouse_name", due.run_of(at).alias("event_timestamp"), F.lit(RESIZE_TYPE).alias("event_type"),
        resize_message(F.col("warehouse_name"), F.col("user_name")).alias("event_message"), resize_details().alias("event_details"),
    )


#: The checks that fill the event log: how often each runs, and what finds its events.
CHECKS: dict[str, tuple[dt.timedelta, Callable[[DataFrame, DataFrame, Due], DataFrame]]] = {
    LONG_RUNNING_TYPE: (dt.timedelta(minutes=30), long_running_since),
    RESIZE_TYPE: (dt.timedelta(minutes=240), resizes_since),
}


def read_runs(spark: SparkSession, store: str) -> DataFrame:
    """Every recorded run: alert_name, scheduled_time, last_success (its previous run), new_events, batch."""
    return read_parquet_or_empty(spark, f"{store}/runs", RUNS_DDL)


def _committed(spark: SparkSession, store: str, table: str, ddl: str) -> DataFrame:
    rows = read_parquet_or_empty(spark, f"{store}/{table}", f"{ddl}, batch string")
    return rows.join(read_runs(spark, store).where("new_events > 0").select("batch").distinct(), "batch", "left_semi")


def read_events(spark: SparkSession, store: str) -> DataFrame:
    """The shared event log."""
    return _committed(spark, store, "event_log", EVENT_LOG_DDL).select(*EVENT_COLUMNS)


def read_messages(spark: SparkSession, store: str) -> DataFrame:
    """All messages for the mail sender."""
    return _committed(spark, store, "messages", MESSAGES_DDL).select(*MESSAGE_COLUMNS)


def due_runs(spark: SparkSession, store: str, schedules: dict[str, dt.timedelta], since: dt.datetime, until: dt.datetime) -> list[Due]:
    """What has come due for each alert up to ``until``; an alert that never ran counts from ``since``."""
    last = read_runs(spark, store).groupBy("alert_name").agg(F.max(F.date_format("scheduled_time", "yyyy-MM-dd HH:mm:ss.SSSSSS")).alias("at"))
    known = {row.alert_name: dt.datetime.fromisoformat(row.at) for row in last.collect()}  # one row for each alert
    due = [Due(name, known.get(name, since), every, (until - known.get(name, since)) // every) for name, every in schedules.items()]
    return [runs for runs in due if runs.count > 0]


def record_runs(spark: SparkSession, store: str, due: Sequence[Due], found: DataFrame, batch: str) -> None:
    """Commit a batch: a row for each due run with its number of new events, unless another call has recorded one of them.

    ``found`` has the alert_name and scheduled_time of every new event.
    """
    counts = found.groupBy("alert_name", "scheduled_time").agg(F.count("*").alias("new_events"))
    schedules = spark.createDataFrame(
        [(d.name, str(d.last), d.every // dt.timedelta(microseconds=1), d.count) for d in due], "alert_name string, last string, step bigint, runs bigint"
    )
    run = microseconds(F.col("last").cast("timestamp_ntz")) + F.col("number") * F.col("step")
    runs = schedules.withColumn("number", F.explode(F.sequence(F.lit(1).cast("bigint"), "runs"))).select(
        "alert_name", from_microseconds(run).alias("scheduled_time"), from_microseconds(run - F.col("step")).alias("last_success")
    )
    rows = runs.join(counts, ["alert_name", "scheduled_time"], "left").select(
        "alert_name", "scheduled_time", "last_success", F.coalesce("new_events", F.lit(0)).cast("bigint").alias("new_events"), F.lit(batch).alias("batch")
    )
    taken = read_runs(spark, store).join(F.broadcast(schedules.select("alert_name", "last")), "alert_name").where("scheduled_time > CAST(last AS TIMESTAMP_NTZ)")
    not_exists_gate(rows, taken).coalesce(1).write.mode("append").parquet(f"{store}/runs")


def _write_batch(rows: DataFrame, store: str, table: str, batch: str) -> DataFrame:
    """Write the rows as an uncommitted batch, or nothing if there are none; returns the written rows."""
    if rows.isEmpty():
        return rows
    rows.write.parquet(f"{store}/{table}/batch={batch}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{store}/{table}/batch={batch}")


def run_checks(spark: SparkSession, store: str, log: DataFrame, warehouse_events: DataFrame, since: dt.datetime, until: dt.datetime) -> None:
    """Make every run of the checks that is due up to ``until`` and append its events to the shared log.

    Ids go on from the greatest one in the log, ordered by run, event type, start, query and warehouse; none is used
    twice. Runs that find nothing write no events. With nothing due, nothing changes.
    """
    due = due_runs(spark, store, {name: every for name, (every, _) in CHECKS.items()}, since, until)
    if not due:
        return
    found = None
    for runs in due:
        events = CHECKS[runs.name][1](log, warehouse_events, runs)
        found = events if found is None else found.unionByName(events)
    order = [F.col(c).asc_nulls_first() for c in ("event_timestamp", "event_type", "start_time", "query_id", "warehouse_name")]
    greatest = read_events(spark, store).agg(F.max("event_id")).first()[0] or 0
    batch = uuid.uuid4().hex
    events = _write_batch(assign_dense_ids(found, order, "event_id", greatest).select(*EVENT_COLUMNS), store, "event_log", batch)
    record_runs(spark, store, due, events.select(F.col("event_type").alias("alert_name"), F.col("event_timestamp").alias("scheduled_time")), batch)


def run_digests(spark: SparkSession, store: str, recipients: DataFrame, since: dt.datetime, until: dt.datetime, every: dt.timedelta = dt.timedelta(hours=1)) -> None:
    """Make every run of the digest that is due up to ``until``: mail the events logged since the run before it, if any.

    Each event whose type has recipients is in one message per channel. Run the checks up to the same time first.
    """
    due = due_runs(spark, store, {DIGEST: every}, since, until)
    if not due:
        return
    logged = F.col("event_timestamp")
    fresh = read_events(spark, store).where(due[0].missed(logged)).withColumn("sent_at", due[0].run_of(logged))
    batch = uuid.uuid4().hex
    _write_batch(digest_messages(fresh, exists_gate(recipients, fresh), "sent_at"), store, "messages", batch)
    record_runs(spark, store, due, fresh.select(F.lit(DIGEST).alias("alert_name"), F.col("sent_at").alias("scheduled_time")), batch)


# --- jobs ------------------------------------------------------------------


def alert_schedule_event_log(spark: SparkSession, root: str, since: dt.datetime = SINCE, until: dt.datetime = UNTIL, store: str | None = None) -> DataFrame:
    """The event log that both checks share, after all their runs of a period (catching up if the store has runs already)."""
    store = store or new_work_dir(spark, "alert-schedule")
    run_checks(spark, store, read_table(spark, root, "query_log"), read_table(spark, root, "warehouse_events"), since, until)
    return read_events(spark, store)


def event_digest_since_last_run(
    spark: SparkSession, root: str, since: dt.datetime = SINCE, until: dt.datetime = UNTIL, recipients: Sequence[tuple[str, str, str]] = DEFAULT_RECIPIENTS, store: str | None = None
) -> DataFrame:
    """Hourly messages about the events logged since the hour before; hours without news have none."""
    store = store or new_work_dir(spark, "alert-schedule")
    alert_schedule_event_log(spark, root, since, until, store)
    run_digests(spark, store, spark.createDataFrame(list(recipients), RECIPIENTS_DDL), since, until)
    return read_messages(spark, store)


def alert_run_history(spark: SparkSession, root: str, since: dt.datetime = SINCE, until: dt.datetime = UNTIL, store: str | None = None) -> DataFrame:
    """Every scheduled run of the checks and the digest, with how many events it found; silent runs have a row too."""
    store = store or new_work_dir(spark, "alert-schedule")
    event_digest_since_last_run(spark, root, since, until, store=store)
    return read_runs(spark, store).select("alert_name", "scheduled_time", "last_success", (F.col("new_events") > 0).alias("condition_met"), "new_events")
