"""Feeds and streams across stops, restarts and replayed loads."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F
from lakeops.operators.querylog import is_long_running
from lakeops.streaming.alerts import read_stream_log, run_long_running_stream


def work():
    return tempfile.mkdtemp(prefix="lakeops-stream-", dir="/tmp")


def land(spark, df, landing, name):
    """Write ``df`` as one Parquet file and move it into the landing folder in one step."""
    tmp = tempfile.mkdtemp(prefix="lakeops-land-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, "out"))
    part = glob.glob(os.path.join(tmp, "out", "*.parquet"))[0]
    os.makedirs(landing, exist_ok=True)
    shutil.move(part, os.path.join(landing, f"{name}.parquet"))


def rows_of(df):
    return sorted(map(repr, df.collect()))


def staging(spark, sf001):
    return spark.read.parquet(f"{sf001}/customer_staging.parquet")


def test_long_running_stream_adds_no_duplicates(spark, sf001):
    log = spark.read.parquet(f"{sf001}/query_log.parquet")
    w = work()
    landing = f"{w}/landing"
    first = log.where(F.col("start_time") < "2023-07-16")
    land(spark, first, landing, "a")
    run_long_running_stream(spark, landing, f"{w}/events", f"{w}/ckpt")
    land(spark, log.where(F.col("start_time") >= "2023-07-16"), landing, "b")
    land(spark, first, landing, "a_again")  # re-exported rows of already alerted queries
    run_long_running_stream(spark, landing, f"{w}/events", f"{w}/ckpt")
    events = read_stream_log(spark, f"{w}/events").collect()
    expected = {r.query_id for r in log.where(is_long_running() & F.col("query_id").isNotNull()).select("query_id").distinct().collect()}
    assert sorted(e.query_id for e in events) == sorted(expected)
    ids = [e.event_id for e in events]
    assert len(ids) == len(set(ids)) and min(ids) >= 1


def test_resize_stream_adds_no_duplicates(spark, sf001):
    from lakeops.operators.querylog import large_resizes
    from lakeops.streaming.alerts import RESIZE_LOG_DDL, run_resize_stream

    events = spark.read.parquet(f"{sf001}/warehouse_events.parquet")
    log = spark.read.parquet(f"{sf001}/query_log.parquet")
    w = work()
    landing = f"{w}/landing"
    land(spark, events.where(F.col("timestamp") < "2023-07-16"), landing, "a")
    run_resize_stream(spark, landing, log, f"{w}/events", f"{w}/ckpt")
    land(spark, events.where(F.col("timestamp") >= "2023-07-16"), landing, "b")
    land(spark, events, landing, "all_again")  # repeated event rows
    run_resize_stream(spark, landing, log, f"{w}/events", f"{w}/ckpt")
    got = read_stream_log(spark, f"{w}/events", RESIZE_LOG_DDL).collect()
    want = {(r.timestamp, r.warehouse_name, r.query_id) for r in large_resizes(events, log).collect()}
    assert sorted(map(repr, [(r.timestamp, r.warehouse_name, r.query_id) for r in got])) == sorted(map(repr, want))
    ids = [r.event_id for r in got]
    assert len(ids) == len(set(ids))
