"""Jobs without reference SQL checked against plain-Python versions over the same rows."""

import datetime as dt
import json
import os
from collections import Counter

from lakeops.plans import querylog, storage

FIELDS = ["query_id", "query_type", "start_time", "user_name", "warehouse_name", "end_time", "total_elapsed_time",
          "execution_status", "error_code", "error_message"]


def _key(r):
    # nulls lowest, as in the job's preference order
    def k(v):
        return (v is not None, v if v is not None else "")

    return (
        r.end_time is not None, k(r.total_elapsed_time), k(r.execution_status), k(r.end_time), k(r.query_text),
        k(r.start_time), k(r.query_type), k(r.user_name), k(r.warehouse_name), k(r.error_code), k(r.error_message),
    )


def states(rows):
    best = {}
    for r in rows:
        if r.query_id is None:
            continue
        if r.query_id not in best or _key(r) > _key(best[r.query_id]):
            best[r.query_id] = r
    return best


def test_long_running_alert_matches_python(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/query_log.parquet").collect()
    qualifying = sorted(
        s.start_time for s in states(rows).values()
        if s.execution_status is not None and s.execution_status != "SUCCESS" and s.total_elapsed_time > 900_000
    )
    now = qualifying[len(qualifying) // 2] + dt.timedelta(minutes=10)  # a run just after some qualifying start
    last = now - dt.timedelta(minutes=45)
    lo = max(now - dt.timedelta(hours=1), last)
    want = sorted(
        (s.start_time, q) for q, s in states(rows).items()
        if s.execution_status is not None and s.execution_status != "SUCCESS" and s.total_elapsed_time > 900_000
        and lo < s.start_time <= now
    )
    got = querylog.long_running_query_alert(spark, sf001, now=now, last_success=last).orderBy("event_id").collect()
    assert want
    assert [r.event_message for r in got] == [f"Long running query ({q}) detected." for _, q in want]
    assert [r.event_id for r in got] == list(range(1, len(want) + 1))
    for r in got:
        d = json.loads(spark.createDataFrame([(r.event_details,)], "v variant").selectExpr("to_json(v)").first()[0])
        assert set(d) == set(FIELDS)


def test_backfill_matches_python(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/query_log.parquet").collect()
    t0, runs, step = dt.datetime(2023, 7, 10), 336, dt.timedelta(minutes=30)
    t1 = t0 + runs * step
    found = []
    for q, s in states(rows).items():
        if s.execution_status is None or s.execution_status == "SUCCESS" or s.total_elapsed_time <= 900_000:
            continue
        if not (t0 < s.start_time <= t1):
            continue
        k = -(-(s.start_time - t0) // step)
        found.append((t0 + k * step, s.start_time, q))
    found.sort()
    got = querylog.long_running_alert_backfill(spark, sf001, t0=t0, runs=runs).orderBy("event_id").collect()
    assert [(r.event_id, r.event_timestamp, r.event_message) for r in got] == [
        (i + 1, run, f"Long running query ({q}) detected.") for i, (run, _, q) in enumerate(found)
    ]


def test_resize_alert_matches_python(spark, odd):
    log = spark.read.parquet(f"{odd}/query_log.parquet").collect()
    events = spark.read.parquet(f"{odd}/warehouse_events.parquet").collect()
    users = {}
    for r in log:
        if r.query_id is not None and r.query_text is not None and "xlarge" in r.query_text.lower():
            users[r.query_id] = max(filter(None, [users.get(r.query_id), r.user_name]), default=None)
    now, last = dt.datetime(2023, 7, 31, 23, 59, 59), dt.datetime(2023, 7, 15)
    hits = {
        (e.timestamp, e.warehouse_name, e.query_id)
        for e in events
        if e.event_reason == "WAREHOUSE_RESIZE" and e.event_name == "RESIZE_WAREHOUSE" and e.event_state == "COMPLETED"
        and last < e.timestamp <= now and e.query_id in users
    }
    want = sorted(hits, key=lambda h: (h[0], h[2], h[1] or ""))
    assert want
    got = querylog.warehouse_resize_alert(spark, odd, now=now, last_success=last).orderBy("event_id").collect()
    assert len(got) == len(want)
    for r, (ts, wh, q) in zip(got, want):
        user = users[q]
        msg = None if wh is None or user is None else f"Warehouse {wh} has been resized by {user} to XLARGE or higher."
        assert r.event_message == msg


def test_table_preview_is_a_sub_multiset(spark, odd):
    cols = ["query_id", "query_text", "execution_status", "start_time", "total_elapsed_time"]
    table = Counter(tuple(r) for r in spark.read.parquet(f"{odd}/query_log.parquet").select(*cols).collect())
    for n in (0, 7, 10**9):
        got = Counter(tuple(r) for r in storage.table_preview(spark, odd, n=n).collect())
        assert sum(got.values()) == min(n, sum(table.values()))
        assert all(table[k] >= c for k, c in got.items())


def test_staged_files_listing_matches_the_folder(spark, sf001):
    stage = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"lakeops-stage-{os.getpid()}-{dt.datetime.now():%H%M%S%f}")
    got = {r.path.replace("file:", ""): r.size for r in storage.list_staged_files(spark, sf001, stage).collect()}
    on_disk = {}
    for folder, _, files in os.walk(stage):
        for f in files:
            if not f.startswith((".", "_")):
                p = os.path.join(folder, f)
                on_disk[p] = os.path.getsize(p)
    assert got == on_disk and got
    sales = spark.read.parquet(f"{sf001}/regional_sales.parquet").count()
    back = spark.read.option("header", True).option("multiLine", True).csv(stage).count()
    assert back == sales
