"""Scheduled checks, digests and plan shapes (rows here are made up for the tests)."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeops.operators.querylog import STATE_COLUMNS, latest_state
from lakeops.plans import access, cases, customers, documents, orders, querylog, storage
from lakeops.plans.querylog import digest, long_running_events, run_scheduled_check
from lakeops.sources.tables import read_table, table_schema

NOW = dt.datetime(2023, 7, 20, 12, 0)


def log_rows(spark, rows):
    """rows: (query_id, status, elapsed_ms, start, end)."""
    full = []
    for qid, status, elapsed, start, end in rows:
        full.append((qid, "select 1", None, None, "SELECT", "U1", "R1", "WH", "Small", status, None, None, start, end, elapsed, None, None))
    return spark.createDataFrame(full, table_schema("query_log"))


def test_long_running_window_is_half_open_and_uses_latest_state(spark):
    last = NOW - dt.timedelta(minutes=30)
    log = log_rows(
        spark,
        [
            ("q-on-boundary", "FAILED_WITH_ERROR", 1_000_000, last, last + dt.timedelta(minutes=20)),
            ("q-inside", "FAILED_WITH_ERROR", 1_000_000, NOW - dt.timedelta(minutes=10), None),
            ("q-at-now", "RUNNING", 1_000_000, NOW, None),
            ("q-short", "FAILED_WITH_ERROR", 900_000, NOW - dt.timedelta(minutes=5), None),
            ("q-recovered", "RUNNING", 2_000_000, NOW - dt.timedelta(minutes=5), None),
            ("q-recovered", "SUCCESS", 2_100_000, NOW - dt.timedelta(minutes=5), NOW),
            ("q-null-status", None, 5_000_000, NOW - dt.timedelta(minutes=5), None),
        ],
    )
    got = long_running_events(log, NOW, last, max_event_id=7).orderBy("event_id").collect()
    assert [(r.event_id, r.event_message) for r in got] == [
        (8, "Long running query (q-inside) detected."),
        (9, "Long running query (q-at-now) detected."),
    ]
    import json

    details = json.loads(
        long_running_events(log, NOW, last).selectExpr("to_json(event_details) j").first().j
    )
    assert set(details) == {
        "query_id", "query_type", "start_time", "user_name", "warehouse_name", "end_time",
        "total_elapsed_time", "execution_status", "error_code", "error_message",
    }
    assert details["end_time"] is None


def test_scheduled_runs_append_and_advance_last_success(spark):
    log = log_rows(
        spark,
        [
            ("q1", "FAILED_WITH_ERROR", 1_000_000, NOW - dt.timedelta(minutes=50), None),
            ("q2", "FAILED_WITH_ERROR", 1_000_000, NOW + dt.timedelta(minutes=10), None),
        ],
    )
    root = tempfile.mkdtemp(prefix="lakeops-alerts-", dir="/tmp")

    def compute(t):
        def run(last, max_id):
            return long_running_events(log, t, last, max_id)

        return run

    assert run_scheduled_check(spark, root, compute(NOW), NOW) == 1
    # the same scheduled time again (a retried run) rewrites its own events instead of adding more
    assert run_scheduled_check(spark, root, compute(NOW), NOW) == 1
    assert run_scheduled_check(spark, root, compute(NOW + dt.timedelta(minutes=30)), NOW + dt.timedelta(minutes=30)) == 1
    ids = sorted(r.event_id for r in spark.read.parquet(f"{root}/event_log").collect())
    assert ids == [1, 2]
    later = NOW + dt.timedelta(minutes=60)
    assert run_scheduled_check(spark, root, compute(later), later) == 0  # nothing new since the last success


def test_digest_drops_types_without_recipients_and_excludes_cutoff(spark):
    since = dt.datetime(2023, 7, 31)
    events = spark.createDataFrame(
        [
            (1, since, "long_running_query", "at cutoff"),
            (2, since + dt.timedelta(seconds=1), "long_running_query", "after"),
            (3, since + dt.timedelta(hours=1), "long_running_query", None),
            (4, since + dt.timedelta(hours=1), "orphan_type", "nobody listens"),
        ],
        "event_id bigint, event_timestamp timestamp_ntz, event_type string, event_message string",
    )
    recipients = spark.createDataFrame(
        [("long_running_query", "ops", "b@example.test"), ("long_running_query", "ops", "a@example.test"),
         ("long_running_query", "ops", "a@example.test")],
        querylog.RECIPIENTS_DDL,
    )
    rows = digest(events, recipients, since).collect()
    assert len(rows) == 1
    assert rows[0].recipients_email == "a@example.test,b@example.test"
    assert rows[0].email_body == "Event ID:2 -> after\n"


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        orders.monthly_spend, orders.order_kpis, orders.top_merchants, cases.running_total_report,
        cases.population_at_risk, cases.case_type_pivot, querylog.query_state_latest, querylog.query_history_page,
        documents.car_sale_fields, documents.film_catalog_flatten, documents.car_sale_extras,
        access.visible_rows_per_role, access.expand_grants, customers.customer_change_feed, storage.column_profile,
    ],
)
def test_plans_stay_in_the_jvm(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    plan = formatted_plan(orders.monthly_spend(spark, sf001))
    assert "GreaterThanOrEqual(a_delivery_date,2022-02-01)" in plan
    scan = plan.split("delivery_orders.parquet]")[1].split("ReadSchema:")[1].split("\n")[0]
    assert "a_delivery_date" in scan and "a_pickup_delivery" not in scan
    plan = formatted_plan(cases.regional_slice(spark, sf001))
    assert "EqualTo(province_state,South Carolina)" in plan


@pytest.mark.parametrize("columns", [["query_id"], ["execution_status", "total_elapsed_time"], ["query_id", "query_text"], STATE_COLUMNS])
def test_state_columns_are_those_of_the_whole_state(spark, columns):
    rng = random.Random(2)
    fields = [f for f in table_schema("query_log") if f.name in [*STATE_COLUMNS, "error_message"]]
    values = {"string": ["a", "b", "b", None], "bigint": [1, 2, None], "timestamp_ntz": [NOW, NOW + dt.timedelta(1), None]}
    rows = [tuple(rng.choice(values[f.dataType.simpleString()]) for f in fields) for _ in range(500)]
    log = spark.createDataFrame([(f"{r[0]}{i % 40}" if r[0] else None, *r[1:]) for i, r in enumerate(rows * 2)], StructType(fields))
    whole = latest_state(log)
    assert sorted(map(str, latest_state(log, columns).collect())) == sorted(map(str, whole.select(*columns).collect()))


def test_only_columns_that_decide_the_wanted_ones_are_read(spark, sf001):
    log = read_table(spark, sf001, "query_log")
    scan = formatted_plan(latest_state(log, ["query_text"])).split("ReadSchema:")[1].split("\n")[0]
    assert "query_text" in scan and "start_time" not in scan and "user_name" not in scan
    assert "error_message" not in formatted_plan(querylog.query_state_latest(spark, sf001))


def test_running_total_counts_history_before_since(spark):
    rows = [
        ("C", "Confirmed", dt.date(2020, 1, 1), 5),
        ("C", "Confirmed", dt.date(2020, 1, 2), None),
        ("C", "Confirmed", dt.date(2020, 1, 2), 2),
        ("C", "Confirmed", dt.date(2020, 1, 3), 1),
        ("C", "Deaths", dt.date(2020, 1, 3), None),
    ]
    df = spark.createDataFrame(rows, "country_region string, case_type string, date date, difference bigint")
    got = {(r.case_type, r.date): r.running_sum for r in cases.running_totals(df, "C", dt.date(2020, 1, 2)).collect()}
    assert got == {("Confirmed", dt.date(2020, 1, 2)): 7, ("Confirmed", dt.date(2020, 1, 3)): 8, ("Deaths", dt.date(2020, 1, 3)): None}


def test_reconcile_of_a_table_with_itself_has_no_variance(spark, sf001):
    cs = spark.read.parquet(f"{sf001}/case_series.parquet")
    out = cases.reconcile(cs, cs, ["country_region", "date", "case_type"], "cases", "date")
    assert out.where(F.col("has_variance")).count() == 0


def test_inclusive_start_option_counts_the_boundary(spark):
    last = NOW - dt.timedelta(minutes=30)
    log = log_rows(spark, [("q-on-boundary", "FAILED_WITH_ERROR", 1_000_000, last, None)])
    assert long_running_events(log, NOW, last).count() == 0
    assert long_running_events(log, NOW, last, inclusive_start=True).count() == 1
