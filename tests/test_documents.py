"""JSON document jobs checked against a brute-force reading with Python's json module."""

import datetime as dt
import json
import re

import pytest

from lakeops.plans import documents as d


class _Invalid(ValueError):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Invalid("repeated key")
    return dict(pairs)


class _Num:
    def __init__(self, text):
        self.text = text


def _reject_constant(name):
    raise _Invalid(name)


def strict_load(src):
    if src is None:
        return None
    try:
        value = json.loads(
            src,
            object_pairs_hook=_no_dupes,
            parse_constant=_reject_constant,
            parse_float=_Num,
            parse_int=_Num,
        )
    except (ValueError, _Invalid):
        return None
    return value if isinstance(value, dict) else None


def type_name(v):
    if isinstance(v, dict):
        return "OBJECT"
    if isinstance(v, list):
        return "ARRAY"
    if v is None:
        return "NULL_VALUE"
    if isinstance(v, bool):
        return "BOOLEAN"
    if isinstance(v, str):
        return "VARCHAR"
    t = v.text
    if "e" in t or "E" in t:
        return "DOUBLE"
    return "DECIMAL" if "." in t else "INTEGER"


def raw_rows(spark, root):
    return spark.read.parquet(f"{root}/json_documents.parquet").collect()


def valid_docs(spark, root, kind):
    out = []
    for r in raw_rows(spark, root):
        doc = strict_load(r.src)
        if r.doc_kind == kind and doc is not None:
            out.append((r.doc_id, doc))
    return out


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_ingest_status_matches_strict_parser(spark, root):
    expected = {}
    for r in raw_rows(spark, root):
        expected[r.doc_id] = "null" if r.src is None else ("valid" if strict_load(r.src) is not None else "invalid")
    got = {r.doc_id: r.status for r in d.json_documents_ingest(spark, root).collect()}
    assert got == expected


def test_strict_parser_edge_cases(spark):
    from pyspark.sql import functions as F

    from lakeops.functions.json import strict_object

    cases = {
        '{"a":1}': True,
        ' \n{"a": [1, 2.5, "x"]}\t': True,
        '{"a":1} x': False,
        '{"a":1}{"b":2}': False,
        '{"a":1}]': False,
        '{"a":1},{"b":2}': False,
        "{'a':1}": False,
        '{"a":1,"a":2}': False,
        '{"a":{"b":1,"b":2}}': False,
        '{"Rating":"R","rating":"R"}': True,
        "[1,2]": False,
        '{"a":1,}': False,
        '{"a":NaN}': False,
        '"text"': False,
        "": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "src string")
    got = {r.src: r.ok for r in df.select("src", strict_object(F.col("src")).isNotNull().alias("ok")).collect()}
    assert got == cases


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else None


def _get(doc, *path):
    cur = doc
    for p in path:
        if isinstance(p, int):
            if not isinstance(cur, list) or p >= len(cur):
                return None
            cur = cur[p]
        else:
            if not isinstance(cur, dict) or p not in cur:
                return None
            cur = cur[p]
    return cur


def _scalar_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, _Num):
        return v.text
    return v


def _date(text):
    if not isinstance(text, str):
        return None
    for pat, fmt in ((r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"), (r"^\d{1,2}/\d{1,2}/\d{4}$", "%m/%d/%Y")):
        if re.match(pat, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def test_numbers_keep_the_type_they_were_written_with(spark):
    from lakeops.operators.documents import nested_profile, top_level_profile, valid_documents

    numbers = {"1": "INTEGER", "-7": "INTEGER", "0": "INTEGER", "9" * 40: "INTEGER", "1.0": "DECIMAL", "-4.00": "DECIMAL",
               "20275.0": "DECIMAL", "0." + "3" * 45: "DECIMAL", "1e2": "DOUBLE", "-1.50E-7": "DOUBLE", '"1.0"': "VARCHAR", '"a\\\\"': "VARCHAR"}
    members = ", ".join(f'"k{i}, 1.0 \\" 5": {text}' for i, text in enumerate(numbers))
    long = ", ".join(['"x 1 \\n"', "2.0", "3"] * 20_000)
    rows = [(1, "car_sale", f'{{{members}, "list": [{long}]}}')]
    docs = valid_documents(spark.createDataFrame(rows, "doc_id long, doc_kind string, src string"))
    top = {r.path: r.type for r in top_level_profile(docs).collect()}
    assert top == {f'k{i}, 1.0 " 5': kind for i, kind in enumerate(numbers.values())} | {"list": "ARRAY"}
    nested = {r.type: r.n for r in nested_profile(docs).where("path = 'list[]'").collect()}
    assert nested == {"VARCHAR": 20_000, "DECIMAL": 20_000, "INTEGER": 20_000}


def test_only_whole_prices_count(spark):
    prices = {"20275": 20275, "20275.0": None, "1e2": None, '"20275"': 20275, '"5.0"': None, "9" * 40: None, "null": None, "[5]": None}
    rows = [(i, "car_sale", f'{{"vehicle": [{{"price": {text}}}]}}') for i, text in enumerate(prices)]
    docs = d.valid_documents(spark.createDataFrame(rows, "doc_id long, doc_kind string, src string"))
    fields = d.sale_fields(docs)
    assert [r.first_price for r in fields.orderBy("doc_id").collect()] == list(prices.values())
    plan = fields._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 3


def test_car_sale_fields(spark, root):
    expected = set()
    for doc_id, doc in valid_docs(spark, root, "car_sale"):
        price = _get(doc, "vehicle", 0, "price")
        price_text = price if isinstance(price, str) else (price.text if isinstance(price, _Num) else None)
        first_price = int(price_text) if price_text is not None and re.match(r"^[+-]?[0-9]+$", price_text) else None
        veh = doc.get("vehicle")
        expected.add(
            (
                doc_id,
                _date(_get(doc, "date")),
                _scalar_text(_get(doc, "dealership")),
                _scalar_text(_get(doc, "salesperson", "id")),
                _scalar_text(_get(doc, "salesperson", "name")),
                _scalar_text(_get(doc, "vehicle", 0, "make")),
                first_price,
                len(veh) if isinstance(veh, list) else None,
            )
        )
    got = {tuple(r) for r in d.car_sale_fields(spark, root).collect()}
    assert got == expected


def test_car_sale_customers_and_extras(spark, root):
    docs = valid_docs(spark, root, "car_sale")
    cust = set()
    extras = set()
    for doc_id, doc in docs:
        cs = doc.get("customer")
        if isinstance(cs, list):
            for i, c in enumerate(cs):
                cust.add((doc_id, i, _scalar_text(_get(c, "name")), _scalar_text(_get(c, "phone")), _scalar_text(_get(c, "address"))))
        vs = doc.get("vehicle")
        if isinstance(vs, list):
            for vi, v in enumerate(vs):
                xs = _get(v, "extras")
                if isinstance(xs, list):
                    for xi, x in enumerate(xs):
                        extras.add((doc_id, vi, xi, _scalar_text(_get(v, "make")), _scalar_text(_get(v, "model")), _scalar_text(x)))
    assert {tuple(r) for r in d.car_sale_customers(spark, root).collect()} == cust
    assert {tuple(r) for r in d.car_sale_extras(spark, root).collect()} == extras


def _number(v):
    if isinstance(v, _Num):
        return int(float(v.text)) if ("." in v.text or "e" in v.text.lower()) else int(v.text)
    return None


def test_film_catalog(spark, root):
    rows = set()
    rated = set()
    for doc_id, doc in valid_docs(spark, root, "film_catalog"):
        for title, film in doc.items():
            score = _number(_get(film, "Tomato Score"))
            if score is None:
                score = _number(_get(film, "tomatoscore"))
            rows.add((doc_id, title, _scalar_text(_get(film, "Genre")), _scalar_text(_get(film, "Rating")),
                      _scalar_text(_get(film, "rating")), score))
            if isinstance(_get(film, "Rating"), str) and _get(film, "Rating") == "R":
                rated.add((doc_id, title))
    got = d.film_catalog_flatten(spark, root).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == rows
    assert {tuple(r) for r in d.film_rating_filter(spark, root).collect()} == rated


def test_key_profiles(spark, root):
    from collections import Counter

    top = Counter()
    nested = Counter()

    def walk(path, v):
        nested[(path, type_name(v))] += 1
        if isinstance(v, dict):
            for k, x in v.items():
                walk(f"{path}.{k}", x)
        elif isinstance(v, list):
            for x in v:
                walk(f"{path}[]", x)

    for _, doc in valid_docs(spark, root, "car_sale"):
        for k, v in doc.items():
            top[(k, type_name(v))] += 1
            walk(k, v)
    assert {(r.path, r.type): r.n for r in d.json_key_profile(spark, root).collect()} == dict(top)
    assert {(r.path, r.type): r.n for r in d.json_key_profile_recursive(spark, root).collect()} == dict(nested)


def test_path_lookup(spark, root):
    def parse(path):
        out = []
        for part in path.split("."):
            m = re.match(r"^([^\[]*)((?:\[\d+\])*)$", part)
            out.append(m.group(1))
            out.extend(int(i) for i in re.findall(r"\[(\d+)\]", m.group(2)))
        return out

    def render(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)

    expected = set()
    for doc_id, doc in valid_docs(spark, root, "car_sale"):
        for p in d.DEFAULT_PATHS:
            expected.add((doc_id, p, render(_get(doc, *parse(p)))))
    assert {tuple(r) for r in d.car_sale_path_lookup(spark, root).collect()} == expected


def _plain(v):
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if isinstance(v, _Num):
        return json.loads(v.text)
    return v


def test_employee_documents(spark, root):
    emps = {r.k_employee_dlhk: r.a_employee_name for r in spark.read.parquet(f"{root}/employees.parquet").collect()}
    per = {}
    for r in spark.read.parquet(f"{root}/delivery_orders.parquet").collect():
        if r.k_employee_dlhk in emps:
            per.setdefault(r.k_employee_dlhk, []).append(
                (r.k_order_dlhk, r.a_delivery_date.isoformat(), r.m_order_total)
            )
    got = {}
    for r in d.employee_order_documents(spark, root).selectExpr("k_employee_dlhk", "to_json(document) AS j").collect():
        got[r.k_employee_dlhk] = json.loads(r.j, parse_float=str)
    assert set(got) == set(per)
    for key, orders in per.items():
        doc = got[key]
        assert set(doc) == {"employee", "orders"}
        assert doc["employee"] == emps[key]
        want = sorted(orders, key=lambda o: (o[0] is not None, o[0], o[1] is not None, o[1], o[2] is not None, o[2]))
        assert [(o["order"], o["date"]) for o in doc["orders"]] == [(o[0], o[1]) for o in want]
        assert all(set(o) == {"order", "date", "total"} for o in doc["orders"])


def test_reports_read_the_ingested_table_the_same_way(spark, sf001):
    import tempfile

    out = tempfile.mkdtemp(prefix="lakeops-ingest-", dir="/tmp") + "/run"
    d.json_documents_ingest(spark, sf001, out_root=out).count()
    parsed = f"{out}/documents"
    for job in (d.car_sale_fields, d.car_sale_customers, d.car_sale_extras, d.film_catalog_flatten,
                d.json_key_profile, d.json_key_profile_recursive, d.car_sale_path_lookup):
        direct = sorted(map(repr, job(spark, sf001).collect()))
        via_table = sorted(map(repr, job(spark, sf001, parsed=parsed).collect()))
        assert direct == via_table, job.__name__
