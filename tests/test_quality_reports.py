"""Data-quality reports (series gaps, population coverage, repeated weather readings, grant drift, region near
misses, repeated documents, replayed batches, merchant name variants, unattributed resizes, hourly load) on small
hand-built rows, against plain-Python versions or results worked out by hand."""

import datetime as dt
from collections import defaultdict

from lakeops.plans.access import GRANT_IDENTITY, entitlements_frame, grant_drift, near_miss_regions
from lakeops.plans.cases import SERIES_KEYS, population_coverage, repeated_readings, series_gaps
from lakeops.plans.customers import replayed_batches
from lakeops.plans.documents import repeated_documents
from lakeops.plans.orders import name_variants
from lakeops.plans.querylog import hourly_load, unattributed_resizes
from lakeops.sources.tables import TABLE_DDL

D = dt.date


def _case_row(country, state, county, kind, day, cases, fips=None):
    return (country, state, county, fips, day, kind, cases, None, None, None, None, None)


def _python_gaps(rows):
    per_day = defaultdict(list)
    for r in rows:
        per_day[(r[0], r[1], r[2], r[5], r[4])].append(r[6])
    series = defaultdict(dict)
    for (*key, day), values in per_day.items():
        present = [v for v in values if v is not None]
        series[tuple(key)][day] = (max(present) if present else None, len(set(present)) > 1)
    out = {}
    for key, days in series.items():
        order = sorted(days)
        missing = [(b - a).days - 1 for a, b in zip(order, order[1:])]
        falls = sum(
            1 for a, b in zip(order, order[1:])
            if days[a][0] is not None and days[b][0] is not None and days[b][0] < days[a][0]
        )
        found = (
            order[0], order[-1], len(order), sum(missing), sum(1 for m in missing if m > 0), max(missing, default=0),
            falls, sum(1 for d in order if days[d][1]), sum(1 for d in order if days[d][0] is None),
        )
        if found[3] or found[6] or found[7] or found[8]:
            out[key] = found
    return out


def test_series_gaps_match_python(spark):
    rows = [
        # clean series: never reported
        *[_case_row("United States", "Ohio", "Ada", "Confirmed", D(2020, 3, d), d) for d in range(1, 6)],
        # two missing days, a fall, repeated and conflicting copies, a null value
        _case_row("United States", "Ohio", "Bix", "Confirmed", D(2020, 3, 1), 5),
        _case_row("United States", "Ohio", "Bix", "Confirmed", D(2020, 3, 1), 5),
        _case_row("United States", "Ohio", "Bix", "Confirmed", D(2020, 3, 2), 7),
        _case_row("United States", "Ohio", "Bix", "Confirmed", D(2020, 3, 5), 6),
        _case_row("United States", "Ohio", "Bix", "Confirmed", D(2020, 3, 6), 9),
        _case_row("United States", "Ohio", "Bix", "Confirmed", D(2020, 3, 6), 8),
        _case_row("United States", "Ohio", "Bix", "Confirmed", D(2020, 3, 7), None),
        _case_row("United States", "Ohio", "Bix", "Confirmed", D(2020, 3, 8), 10),
        # the same county as Deaths is its own series
        _case_row("United States", "Ohio", "Bix", "Deaths", D(2020, 3, 1), 1),
        _case_row("United States", "Ohio", "Bix", "Deaths", D(2020, 3, 3), 1),
        # null county and province group together
        _case_row("Freedonia", None, None, "Confirmed", D(2020, 3, 1), 3),
        _case_row("Freedonia", None, None, "Confirmed", D(2020, 3, 2), 2),
        _case_row("Freedonia", None, None, "Confirmed", D(2020, 3, 2), 2),
    ]
    df = spark.createDataFrame(rows, TABLE_DDL["case_series"])
    got = {tuple(r[k] for k in SERIES_KEYS): tuple(r)[4:] for r in series_gaps(df).collect()}
    want = _python_gaps(rows)
    assert got == want
    assert ("United States", "Ohio", "Ada", "Confirmed") not in got
    assert got[("United States", "Ohio", "Bix", "Confirmed")] == (D(2020, 3, 1), D(2020, 3, 8), 6, 2, 1, 2, 1, 1, 1)
    assert got[("Freedonia", None, None, "Confirmed")][6] == 1


T = dt.datetime
BEFORE, AFTER = T(2022, 1, 1), T(2023, 1, 1)


def _grant(privilege, name, grantee, created, deleted=None, scope="ONE", on="TABLE"):
    return (created, privilege, on, name, "DB.S", "S", scope, "ROLE", grantee, False, "SYSADMIN", deleted)


def _python_drift(rows):
    by_id = defaultdict(list)
    for r in rows:
        ident = (r[1], r[2], r[3], r[6], r[7], r[8])
        by_id[ident].append((r[0], r[11]))

    def held(copies, t):
        return any(c is not None and c <= t and (d is None or d > t) for c, d in copies)

    out = {}
    for ident, copies in by_id.items():
        before, after = held(copies, BEFORE), held(copies, AFTER)
        events = [c for c, _ in copies if c is not None and BEFORE < c <= AFTER]
        revokes = [d for _, d in copies if d is not None and BEFORE < d <= AFTER]
        if not before and after:
            change = "GRANTED"
        elif before and not after:
            change = "REVOKED"
        elif before and after and revokes:
            change = "REGRANTED"
        elif not before and not after and events:
            change = "GRANTED_AND_REVOKED"
        else:
            continue
        stamps = events + revokes
        out[ident] = (change, min(stamps, default=None), max(stamps, default=None))
    return out


def test_grant_drift_matches_python(spark):
    rows = [
        _grant("SELECT", "DB.S.KEPT", "R1", T(2021, 5, 1)),  # held throughout: no change
        _grant("SELECT", "DB.S.NEW", "R1", T(2022, 3, 1)),
        _grant("SELECT", "DB.S.NEW", "R1", T(2022, 3, 1)),  # repeated row
        _grant("INSERT", "DB.S.GONE", "R2", T(2021, 2, 1), T(2022, 7, 1)),
        _grant("SELECT", "DB.S.BACK", "R2", T(2021, 2, 1), T(2022, 4, 1)),
        _grant("SELECT", "DB.S.BACK", "R2", T(2022, 6, 1)),
        _grant("DELETE", "DB.S.BRIEF", "R3", T(2022, 2, 1), T(2022, 2, 2)),
        _grant("UPDATE", "DB.S.LATER", "R3", T(2023, 3, 1)),  # after the period: no change
        _grant("SELECT", "DB.S.<TABLE>", "R3", T(2021, 1, 1), T(2021, 6, 1), scope="FUTURE"),  # before it
        _grant("USAGE", "R3", "R1", T(2022, 12, 31, 23, 59), on="ROLE"),
        _grant("SELECT", "DB.S.EDGE", "R4", BEFORE, AFTER),  # created at the start, revoked at the end
    ]
    df = spark.createDataFrame(rows, TABLE_DDL["grants"])
    got = {tuple(r[k] for k in GRANT_IDENTITY): (r.change, r.first_event, r.last_event)
           for r in grant_drift(df, BEFORE, AFTER).collect()}
    assert got == _python_drift(rows)
    changes = {ident[2]: change for ident, (change, _, _) in got.items()}
    assert changes == {
        "DB.S.NEW": "GRANTED", "DB.S.GONE": "REVOKED", "DB.S.BACK": "REGRANTED", "DB.S.BRIEF": "GRANTED_AND_REVOKED",
        "R3": "GRANTED", "DB.S.EDGE": "REVOKED",
    }


def test_repeated_documents_name_the_first_copy(spark):
    # made-up documents: a text loaded three times (the first two at the same moment, so the lower id is first),
    # a near copy, null and empty texts
    same = '{"date": "2021-07-01", "dealership": "Harbour Lane Motors"}'
    rows = [
        (7, "car_sale", "a.json.gz", T(2021, 7, 2), same),
        (3, "car_sale", "b.json.gz", T(2021, 7, 1), same),
        (9, "car_sale", "c.json.gz", T(2021, 7, 1), same),
        (4, "car_sale", "c.json.gz", T(2021, 7, 1), same + " "),
        (5, "film_catalog", "d.json.gz", T(2021, 7, 3), None),
        (6, "film_catalog", "d.json.gz", T(2021, 7, 3), None),
        (8, "film_catalog", "e.json.gz", T(2021, 7, 4), ""),
        (10, "film_catalog", "e.json.gz", T(2021, 7, 5), ""),
    ]
    df = spark.createDataFrame(rows, TABLE_DDL["json_documents"])
    got = {(r.doc_id, r.first_doc_id, r.copies) for r in repeated_documents(df).collect()}
    groups = defaultdict(list)
    for r in rows:
        if r[4] is not None:
            groups[r[4]].append((r[3], r[0]))
    want = set()
    for copies in groups.values():
        first = min(copies)[1]
        want |= {(doc, first, len(copies)) for _, doc in copies if doc != first and len(copies) > 1}
    assert got == want == {(7, 3, 3), (9, 3, 3), (10, 8, 2)}


def test_replayed_batches_count_repeated_copies(spark):
    # made-up customers: batch 1 is clean, batch 2 landed twice, batch 3 has near copies only (a null differs)
    rows = [
        (1, "Ann", "1 Elm St", "02134", 1, T(2021, 9, 1)),
        (2, "Bo", "2 Oak St", "10001", 1, T(2021, 9, 1)),
        (1, "Ann", "1 Elm Street", "02134", 2, T(2021, 9, 2)),
        (1, "Ann", "1 Elm Street", "02134", 2, T(2021, 9, 2)),
        (None, None, None, None, 2, T(2021, 9, 2, 0, 1)),
        (None, None, None, None, 2, T(2021, 9, 2, 0, 1)),
        (None, None, None, None, 2, T(2021, 9, 2, 0, 1)),
        (3, "Cy", None, "2134", 3, T(2021, 9, 3)),
        (3, "Cy", "", "2134", 3, T(2021, 9, 3)),
    ]
    df = spark.createDataFrame(rows, TABLE_DDL["customer_staging"])
    got = {r.batch_id: tuple(r)[1:] for r in replayed_batches(df).collect()}
    copies = defaultdict(int)
    for r in rows:
        copies[r] += 1
    want = {}
    for b in {r[4] for r in rows}:
        mine = {r: n for r, n in copies.items() if r[4] == b}
        repeated = sum(n - 1 for n in mine.values())
        if repeated:
            stamps = [r[5] for r in mine]
            want[b] = (sum(mine.values()), len(mine), repeated, min(stamps), max(stamps))
    assert got == want == {2: (5, 2, 3, T(2021, 9, 2), T(2021, 9, 2, 0, 1))}


def test_merchant_name_variants(spark):
    import decimal

    # made-up merchants: one chain under three spellings, one name spelled once, one merchant without orders
    merchants = spark.createDataFrame(
        [("m1", "Blue Fern Cafe", None, "X"), ("m2", "BLUE FERN CAFE ", None, "X"), ("m3", "blue fern cafe", None, "Y"),
         ("m4", "Blue Fern Cafe", None, "Z"), ("m5", "Maple Grill", None, "X")],
        TABLE_DDL["merchants"],
    )
    amounts = {"m1": [10, 5], "m2": [7], "m4": [1, 1, 1], "m5": [3], None: [99]}
    orders = spark.createDataFrame(
        [(f"o{i}", "e1", k, D(2022, 3, 1), "Pickup", None, *([decimal.Decimal(a)] * 7), False)
         for i, (k, a) in enumerate((k, a) for k, xs in amounts.items() for a in xs)],
        TABLE_DDL["delivery_orders"],
    )
    got = {(r.a_merchant_name, r.merchant_keys, r.order_rows, r.order_total, r.spellings)
           for r in name_variants(merchants, orders).collect()}
    assert got == {
        ("Blue Fern Cafe", 2, 5, decimal.Decimal("18.00"), 3),
        ("BLUE FERN CAFE ", 1, 1, decimal.Decimal("7.00"), 3),
        ("blue fern cafe", 1, 0, decimal.Decimal("0.00"), 3),
    }


def test_population_coverage_lists_one_sided_codes(spark):
    # made-up codes: 45001 on both sides, 45003 cases only, 99990 block groups only (one repeated), null fips ignored
    cases = spark.createDataFrame(
        [_case_row("United States", "SC", "A", "Confirmed", D(2020, 3, 1), 1, "45001"),
         _case_row("United States", "SC", "B", "Confirmed", D(2020, 3, 1), 1, "45003"),
         _case_row("United States", "SC", "B", "Deaths", D(2020, 3, 1), 1, "45003"),
         _case_row("Freedonia", None, None, "Confirmed", D(2020, 3, 1), 1)],
        TABLE_DDL["case_series"],
    )
    blocks = spark.createDataFrame(
        [("450010001001", 10, 5, 5), ("999900001001", 7, 3, 4), ("999900001001", None, 3, 4),
         ("999900001002", 2, 1, 1)],
        TABLE_DDL["population_blocks"],
    )
    got = {tuple(r) for r in population_coverage(cases, blocks).collect()}
    assert got == {("45003", 2, 0, None, "CASES_ONLY"), ("99990", 0, 2, 9, "BLOCKS_ONLY")}


def test_near_miss_regions(spark):
    import decimal

    # made-up sales: exact, lower-case, padded and unknown regions, and a null one
    regions = ["EMEA", "emea", "emea", " APAC ", "Mars", None, "latam"]
    sales = spark.createDataFrame(
        [(f"P{i}", r, "T", 1.0, decimal.Decimal(1), T(2022, 1, 1)) for i, r in enumerate(regions)],
        TABLE_DDL["regional_sales"],
    )
    ents = entitlements_frame(spark, [("EMEA", "PUBLIC"), ("APAC", "analyst"), ("APAC", "ANALYST"), ("APAC", "ops"),
                                      ("LATAM", "sales")])
    got = {tuple(r) for r in near_miss_regions(sales, ents).collect()}
    assert got == {("emea", "EMEA", 2, 1), (" APAC ", "APAC", 1, 2), ("latam", "LATAM", 1, 1)}


def test_repeated_readings(spark):
    # made-up readings: an exact repeat, a repeat whose copy lost its average, and a day reported once
    rows = [
        ("US", "10001", D(2020, 6, 1), 70.0, 60.0, 80.0, 0.1),
        ("US", "10001", D(2020, 6, 1), 70.0, 60.0, 80.0, 0.1),
        ("US", "10001", D(2020, 6, 2), 71.0, 61.0, 81.0, None),
        ("US", "10001", D(2020, 6, 2), None, 61.0, 81.0, None),
        ("US", "10001", D(2020, 6, 2), None, 61.0, 81.0, None),
        ("US", "10002", D(2020, 6, 1), 69.0, 59.0, 79.0, 0.0),
    ]
    df = spark.createDataFrame(rows, TABLE_DDL["weather_daily"])
    got = {tuple(r) for r in repeated_readings(df).collect()}
    assert got == {("US", "10001", D(2020, 6, 1), 2, 1, False), ("US", "10001", D(2020, 6, 2), 3, 2, True)}


def test_unattributed_resizes(spark):
    # made-up events: a logged resize (with its STARTED row), one without id (repeated), one whose statement is missing
    def event(ts, wh, state, qid, name="RESIZE_WAREHOUSE", reason="WAREHOUSE_RESIZE"):
        return (ts, 1, wh, None, name, reason, state, "U", "R", qid)

    events = spark.createDataFrame(
        [event(T(2023, 7, 1, 1), "WH_A", "STARTED", "q1"), event(T(2023, 7, 1, 2), "WH_A", "COMPLETED", "q1"),
         event(T(2023, 7, 2), "WH_B", "COMPLETED", None), event(T(2023, 7, 2), "WH_B", "COMPLETED", None),
         event(T(2023, 7, 3), "WH_C", "COMPLETED", "q9"), event(T(2023, 7, 4), "WH_C", "STARTED", "q8"),
         event(T(2023, 7, 5), "WH_C", "COMPLETED", None, name="SUSPEND_CLUSTER", reason="WAREHOUSE_AUTOSUSPEND")],
        TABLE_DDL["warehouse_events"],
    )
    log = spark.createDataFrame(
        [("q1", "alter warehouse wh_a set warehouse_size = 'XLARGE'"), ("q2", "select 1"), (None, "select 2")],
        "query_id string, query_text string",
    )
    got = {tuple(r) for r in unattributed_resizes(events, log).collect()}
    assert got == {(T(2023, 7, 2), "WH_B", None, "NO_STATEMENT_ID"), (T(2023, 7, 3), "WH_C", "q9", "STATEMENT_NOT_LOGGED")}


def test_hourly_load_counts_each_query_once_by_its_current_state(spark):
    # made-up log: q1 seen running then failed (re-exported twice), q2 succeeded, q3 queued, q4 has no warehouse,
    # q5 started before the period
    def row(qid, wh, status, start, end, ms):
        return (qid, "select 1", None, None, "SELECT", "U", "R", wh, "XSMALL", status, None, None, start, end, ms,
                None, None)

    h = T(2023, 7, 3, 10)
    rows = [
        row("q1", "WH", "RUNNING", h.replace(minute=5), None, 1000),
        row("q1", "WH", "FAILED_WITH_ERROR", h.replace(minute=5), h.replace(hour=11), 3_300_000),
        row("q1", "WH", "FAILED_WITH_ERROR", h.replace(minute=5), h.replace(hour=11), 3_300_000),
        row("q2", "WH", "SUCCESS", h.replace(minute=50), h.replace(minute=51), 60_000),
        row("q3", "WH", "QUEUED", h.replace(hour=11, minute=1), None, 5),
        row("q4", None, "SUCCESS", h.replace(minute=7), h.replace(minute=7), 1),
        row("q5", "WH", "SUCCESS", T(2023, 6, 30, 23), T(2023, 7, 1, 0, 30), 5_400_000),
    ]
    log = spark.createDataFrame(rows, TABLE_DDL["query_log"])
    got = {tuple(r) for r in hourly_load(log, T(2023, 7, 1), T(2023, 8, 1)).collect()}
    assert got == {
        ("WH", h, 2, 1, 0, 1, 3_360_000, 3_300_000),
        ("WH", h.replace(hour=11), 1, 0, 1, 0, 5, 5),
    }
