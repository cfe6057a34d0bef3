"""Time windows pick the same rows whatever the session's time zone, and checks that share a log keep all events."""

import datetime as dt

import pytest

from compare import canonical
from lakeops.plans import access, customers, querylog

JOBS = [
    querylog.query_history_page, querylog.warehouse_resize_alert, querylog.long_running_alert_backfill, querylog.alert_digest,
    querylog.warehouse_hourly_load, querylog.failed_queries_by_user, customers.customer_change_feed, customers.customer_updates_only,
    access.grant_drift_report,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_same_rows_in_another_zone(spark, sf001, job):
    def rows():
        df = job(spark, sf001)
        return canonical(df.select([df[c].cast("string") for c in df.columns]).collect())

    expected = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == expected and expected


def test_two_checks_share_a_log(spark, sf001, tmp_path):
    now, root = dt.datetime(2023, 7, 31, 23, 59, 59), str(tmp_path)
    alone = [job(spark, sf001, now=now, last_success=None).count() for job in (querylog.long_running_query_alert, querylog.warehouse_resize_alert)]
    querylog.long_running_query_alert(spark, sf001, now=now, log_root=root)
    log = querylog.warehouse_resize_alert(spark, sf001, now=now, log_root=root)
    ids = [r.event_id for r in log.collect()]
    assert len(ids) == sum(alone) > 0 and len(set(ids)) == len(ids)
    with pytest.raises(ValueError, match="not empty"):
        querylog.long_running_alert_backfill(spark, sf001, log_root=root)
