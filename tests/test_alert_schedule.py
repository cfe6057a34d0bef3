"""Scheduled alerts over a shared log, the digest and the run history, against a run-by-run simulation."""

import datetime as dt
import json
from collections import Counter

import pytest
from test_bruteforce import states

from lakeops.plans import alert_schedule
from lakeops.plans.querylog import RECIPIENTS_DDL

SINCE, UNTIL = alert_schedule.SINCE, alert_schedule.UNTIL


def simulated_events(log, warehouse_events, since, until):
    """The events of all runs, one run after another."""
    found = []
    current = [s for s in states(log).values() if s.execution_status not in (None, "SUCCESS") and s.total_elapsed_time > 900_000]
    users = {}
    for row in log:
        if row.query_id is not None and "xlarge" in (row.query_text or "").lower():
            users[row.query_id] = max(users.get(row.query_id, ""), row.user_name)
    resizes = {
        (e.timestamp, e.query_id, e.warehouse_name) for e in warehouse_events
        if (e.event_reason, e.event_name, e.event_state) == ("WAREHOUSE_RESIZE", "RESIZE_WAREHOUSE", "COMPLETED") and e.query_id in users
    }
    for every, kind, starts in (
        (30, "long_running_query", [(s.start_time, s.query_id, s.warehouse_name) for s in current]), (240, "large_warehouse_resizing", resizes)
    ):
        run = since
        while run < until:
            last, run = run, run + dt.timedelta(minutes=every)
            found += [(run, kind, start, query, name) for start, query, name in starts if last < start <= run]
    return sorted(found, key=lambda e: tuple((x is not None, x) for x in e))


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("query_log", "warehouse_events")]


def test_every_event_is_logged_by_its_run(spark, sf001, tables, tmp_path):
    expected = simulated_events(*(t.collect() for t in tables), SINCE, UNTIL)
    log = alert_schedule.alert_schedule_event_log(spark, sf001, store=str(tmp_path)).selectExpr("*", "to_json(event_details) AS details").orderBy("event_id").collect()
    assert len({kind for _, kind, *_ in expected}) == 2
    assert [r.event_id for r in log] == list(range(1, len(expected) + 1))
    assert [(r.event_timestamp, r.event_type) for r in log] == [e[:2] for e in expected]
    details = [json.loads(r.details) for r in log]
    assert [(d["query_id"], d.get("warehouse_name")) for d in details] == [e[3:] for e in expected]

    again = alert_schedule.alert_schedule_event_log(spark, sf001, store=str(tmp_path))
    assert sorted(r.event_id for r in again.collect()) == [r.event_id for r in log]


def test_catching_up_in_steps_gives_the_same_log(spark, sf001, tmp_path):
    whole = alert_schedule.alert_schedule_event_log(spark, sf001, store=str(tmp_path / "whole"))
    for day in (4, 4, 11, 32):
        steps = alert_schedule.alert_schedule_event_log(spark, sf001, until=SINCE + dt.timedelta(days=day - 1), store=str(tmp_path / "steps"))
    text = lambda df: sorted(map(tuple, df.selectExpr("event_id", "event_timestamp", "event_message", "to_json(event_details)").collect()))
    assert text(steps) == text(whole)


def test_a_batch_without_recorded_runs_does_not_count(spark, sf001, tables, tmp_path, monkeypatch):
    def fail(*_):
        raise RuntimeError("made up: the job dies before its runs are recorded")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(alert_schedule, "record_runs", fail)
        alert_schedule.run_checks(spark, str(tmp_path), *tables, SINCE, UNTIL)
    assert alert_schedule.read_events(spark, str(tmp_path)).count() == 0
    alert_schedule.run_checks(spark, str(tmp_path), *tables, SINCE, UNTIL)
    ids = [r.event_id for r in alert_schedule.read_events(spark, str(tmp_path)).collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1)) and ids


def test_digest_and_history(spark, sf001, tmp_path):
    store = str(tmp_path)
    recipients = [("long_running_query", "mail", "b@example.test"), ("long_running_query", "mail", "a@example.test"), ("long_running_query", "chat", "c@example.test")]
    messages = alert_schedule.event_digest_since_last_run(spark, sf001, recipients=recipients, store=store).collect()
    events = alert_schedule.read_events(spark, store).orderBy("event_id").collect()
    expected = {}
    for e in events:
        if e.event_type == "long_running_query":
            hour = SINCE + dt.timedelta(hours=-((SINCE - e.event_timestamp) // dt.timedelta(hours=1)))
            expected[hour] = expected.get(hour, "") + f"Event ID:{e.event_id} -> {e.event_message}\n"
    assert {(m.sent_at, m.notification_integration, m.recipients_email): m.email_body for m in messages} == {
        (hour, *to): body for hour, body in expected.items() for to in (("mail", "a@example.test,b@example.test"), ("chat", "c@example.test"))
    }

    history = alert_schedule.alert_run_history(spark, sf001, store=store).collect()
    runs, found = Counter(r.alert_name for r in history), Counter()
    for r in history:
        found[r.alert_name] += r.new_events
        assert r.condition_met == (r.new_events > 0) and SINCE <= r.last_success < r.scheduled_time <= UNTIL
    assert runs == {"long_running_query": 31 * 48, "large_warehouse_resizing": 31 * 6, "event_digest": 31 * 24}
    logged = Counter(e.event_type for e in events)
    assert found == logged + Counter({"event_digest": len(events)})


def test_a_digest_without_news_writes_nothing(spark, tmp_path):
    recipients = spark.createDataFrame([("long_running_query", "mail", "a@example.test")], RECIPIENTS_DDL)
    alert_schedule.run_digests(spark, str(tmp_path), recipients, SINCE, SINCE + dt.timedelta(hours=3))
    assert not (tmp_path / "messages").exists()
    assert [r.new_events for r in alert_schedule.read_runs(spark, str(tmp_path)).collect()] == [0, 0, 0]
