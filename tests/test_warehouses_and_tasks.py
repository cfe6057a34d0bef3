"""Credit usage, task failures and statement patterns against plain-Python versions over small made-up rows."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from lakeops.plans import statements, tasks, warehouses
from lakeops.sources.tables import TABLE_DDL

START = dt.datetime(2023, 7, 1)
MINUTE = dt.timedelta(minutes=1)


def rows_of(spark, table, rows):
    """A table of dictionaries; columns that aren't given are null."""
    columns = [c.split()[0] for c in TABLE_DDL[table].split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], TABLE_DDL[table])


@pytest.mark.parametrize("seed", range(3))
def test_credits_match_a_walk_minute_by_minute(spark, seed):
    rng = random.Random(seed)
    sizes, rates = ["S", "M", "L", "?", None], {"S": 1.0, "M": 2.0, "L": 4.0}
    queries = [
        {"warehouse_name": rng.choice(["A", "B", None]), "warehouse_size": rng.choice(sizes), "start_time": START + rng.randrange(-300, 500) * MINUTE, "total_elapsed_time": rng.choice([0, 1, 5, 90]) * 60_000}
        for _ in range(40)
    ]
    events = [
        {"timestamp": START + rng.randrange(-300, 500) * MINUTE, "warehouse_name": rng.choice("AC"), "event_name": rng.choice(["RESUME_WAREHOUSE", "SUSPEND_WAREHOUSE", "RESIZE_WAREHOUSE"]), "event_state": rng.choice(["COMPLETED", "COMPLETED", "STARTED"])}
        for _ in range(30)
    ]
    expected = {}
    for name in "ABC":
        for step in range(6 * 60):
            at = START + step * MINUTE
            own = [q for q in queries if q["warehouse_name"] == name]
            switches = [e for e in events if e["warehouse_name"] == name and e["event_state"] == "COMPLETED" and e["event_name"] != "RESIZE_WAREHOUSE" and e["timestamp"] <= at]
            on = any(q["start_time"] <= at < q["start_time"] + dt.timedelta(milliseconds=q["total_elapsed_time"]) for q in own)
            if switches:
                on |= max((e["timestamp"], e["event_name"]) for e in switches)[1] == "RESUME_WAREHOUSE"
            known = [(q["start_time"], rates[q["warehouse_size"]]) for q in own if q["warehouse_size"] in rates and q["start_time"] <= at]
            if on:
                seconds, credits = expected.get((name, at.replace(minute=0)), (0, 0))
                expected[name, at.replace(minute=0)] = seconds + 60, credits + (max(known)[1] if known else 0) / 60
    log, warehouse_events = rows_of(spark, "query_log", queries * 2), rows_of(spark, "warehouse_events", events * 2)
    prices = spark.createDataFrame(list(rates.items()) * 2, TABLE_DDL["warehouse_credit_rates"])
    found = warehouses.credit_usage(log, warehouse_events, prices, START, START + dt.timedelta(hours=6)).collect()
    assert {(r.warehouse_name, r.hour_start): (r.running_seconds, pytest.approx(r.credits)) for r in found} == expected


@pytest.mark.parametrize("seed", range(3))
def test_failed_tasks_match_brute_force(spark, seed):
    rng = random.Random(seed)
    edges = [("b", "a"), ("c", "b"), ("d", "b"), ("d", "c"), ("e", "d"), ("a", "e") if seed else ("f", "e")]  # some graphs have a cycle
    rows = []
    for run in range(12):
        for task, before in [("a", None), *edges]:
            if rng.random() < 0.8:
                rows.append({"run_id": run, "task_name": task, "predecessor": before, "state": rng.choice(["SUCCEEDED", "FAILED", "SKIPPED"]), "scheduled_time": START + (rng.randrange(4) * 1440 + rng.randrange(5)) * MINUTE})
    behind = {t: set() for t, _ in [("a", None), *edges]}
    for task in behind:
        todo = [task]
        while todo:
            at = todo.pop()
            for follower in {r["task_name"] for r in rows if r["predecessor"] == at} - behind[task]:
                behind[task].add(follower)
                todo.append(follower)
        behind[task].discard(task)
    good = {(r["run_id"], r["task_name"]) for r in rows if r["state"] == "SUCCEEDED"}
    expected = set()
    for run, task in {(r["run_id"], r["task_name"]) for r in rows if r["state"] == "FAILED"} - good:
        at = max(r["scheduled_time"] for r in rows if (r["run_id"], r["task_name"], r["state"]) == (run, task, "FAILED"))
        after = [r["scheduled_time"] for r in rows if r["task_name"] == task and r["state"] == "SUCCEEDED" and r["scheduled_time"] > at]
        expected.add((run, task, at, len(behind[task]), sum((run, f) not in good for f in behind[task]), min(after, default=None)))
    found = tasks.failure_impact(rows_of(spark, "task_runs", rows + rows[:20])).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_statement_patterns(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["'", "'", "a", " ", "\n", "12", "?", "é"]) for _ in range(rng.randrange(14))) for _ in range(300)]
    texts += ["'" * 100_001, "select " + "'it''s', " * 20_000]
    clean = lambda t: re.sub("[ \t\r\n]+", " ", re.sub("[0-9]+", "?", re.sub("(?:'[^']*')+", "?", t))).strip(" ")
    found = spark.createDataFrame([(t,) for t in texts], "q string").select("q", statements.statement_pattern("q").alias("p")).collect()
    assert [(r.q, r.p) for r in found] == [(t, clean(t)) for t in texts]


def test_shares_add_up(spark, sf001):
    assert statements.statement_pattern_cost(spark, sf001).agg(F.sum("elapsed_share")).first()[0] == pytest.approx(1)
    idle = rows_of(spark, "query_log", [{"query_id": "q", "query_text": "select 1", "total_elapsed_time": 0}])
    assert [tuple(r) for r in statements.pattern_cost(idle).collect()] == [("select ?", 1, 0, 0, None)]
    assert statements.pattern_cost(idle.limit(0)).collect() == []


def test_the_log_is_grouped_once_for_total_and_shares(spark, sf001):
    plan = statements.statement_pattern_cost(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "query_log" not in plan and "Exchange" not in plan
