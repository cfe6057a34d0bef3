"""Small inputs with the shapes of the classic demo data sets; every value here is made up."""

import decimal
import json

from pyspark.sql import functions as F

from lakeops.operators.documents import top_level_profile, valid_documents
from lakeops.operators.graph import reachable
from lakeops.plans import access, documents


def _raw(spark, docs, kind):
    rows = [(i + 1, kind, "made-up.json", None, d) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "doc_id bigint, doc_kind string, source_file string, loaded_at timestamp_ntz, src string")


def _car(customers, extras_per_vehicle):
    return json.dumps({
        "date": "2020-01-02",
        "dealership": "Made Up Motors",
        "salesperson": {"id": "7", "name": "Rep Seven"},
        "customer": [{"name": f"C{i}", "phone": "555-0000", "address": f"{i} Elm"} for i in range(customers)],
        "vehicle": [
            {"make": "Mk", "model": f"M{v}", "year": "2020", "price": "1000", "extras": [f"x{j}" for j in range(n)]}
            for v, n in enumerate(extras_per_vehicle)
        ],
    })


def test_car_sale_shapes(spark):
    raw = _raw(spark, [_car(3, [2]), _car(3, [1, 2])], "car_sale")
    docs = valid_documents(raw, "car_sale")
    assert documents.sale_customers(docs).count() == 6
    assert documents.sale_extras(docs).count() == 5
    profile = {(r.path, r.type): r.n for r in top_level_profile(docs).collect()}
    assert profile == {
        ("customer", "ARRAY"): 2, ("vehicle", "ARRAY"): 2, ("date", "VARCHAR"): 2, ("dealership", "VARCHAR"): 2,
        ("salesperson", "OBJECT"): 2,
    }


def test_film_catalog_shapes(spark):
    films = {}
    for i in range(15):
        films[f"Made Up: Title {i}, (Upper)"] = {
            "Genre": "Drama", "Gross": "$1", "IMDB Metascore": "50", "Rating": "R" if i < 2 else "PG",
            "Popcorn Score": 70 if i % 2 else "n/a", "Tomato Score": 80 if i % 3 else "tbd",
        }
    for i in range(23):
        films[f"made up title {i} é"] = {"rating": "R" if i < 14 else "PG-13", "popcornscore": 60, "tomatoscore": 55}
    raw = _raw(spark, [json.dumps(films)], "film_catalog")
    docs = valid_documents(raw, "film_catalog")
    flat = documents.film_members(docs)
    assert flat.count() == 38
    assert flat.where(F.col("genre").isNull()).count() == 23
    assert documents.films_where(docs, "Rating", "R").count() == 2
    assert documents.films_where(docs, "rating", "R").count() == 14


def test_role_and_task_graphs(spark):
    grants = spark.createDataFrame(
        [
            ("ROLE_B", "ROLE", "ROLE_A"), ("ROLE_C", "ROLE", "ROLE_B"), ("ROLE_E", "ROLE", "ROLE_D"),
            ("ROLE_G", "ROLE", "ROLE_F"), ("ROLE_B", "USER", "SOMEONE"), ("ROLE_E", "USER", "SOMEONE"),
        ],
        "name string, granted_to string, grantee_name string",
    ).select(
        F.lit("USAGE").alias("privilege"), F.lit("ROLE").alias("granted_on"), "name", "granted_to", "grantee_name",
        F.lit(None).cast("timestamp_ntz").alias("deleted_on"),
    )
    closure = access.closure(grants).collect()
    role_pairs = {(r.principal, r.role) for r in closure if r.principal_kind == "ROLE"}
    assert len(role_pairs) == 5
    user_roles = {r.role for r in closure if r.principal_kind == "USER"}
    assert user_roles == {"ROLE_B", "ROLE_C", "ROLE_E"}
    edges = spark.createDataFrame([("root", "t1"), ("root", "t2"), ("t1", "t3")], "src string, dst string")
    seeds = spark.createDataFrame([("root", "root")], "root string, node string")
    depths = sorted(r.depth for r in reachable(edges, seeds, ["root"]).collect())
    assert depths == [0, 1, 1, 2]


def test_entitlement_shapes(spark):
    sales = spark.createDataFrame(
        [(f"P{i}", region, "T", 1.0, decimal.Decimal(1), None) for i, region in enumerate(
            ["R1", "R1", "R2", "R2", "R3", "R3", "R4", "R4", "R5", "R6", "R7"]
        )],
        "product_name string, sales_region string, sales_team string, price double, qty decimal(38,0), "
        "created_on timestamp_ntz",
    )
    ents = access.entitlements_frame(
        spark, [("R1", "PUBLIC"), ("R2", "PUBLIC"), ("R3", "PUBLIC"), ("R4", "DEMO_ROLE"), ("R5", "BOSS_LEVEL_ROLE"),
                ("R6", "boss_level_role"), ("R5", "BOSS_LEVEL_ROLE")],
    )
    assert access.visible_to(sales, ents, "PUBLIC").count() == 6
    assert access.visible_to(sales, ents, "DEMO_ROLE").count() == 2
    assert access.visible_to(sales, ents, "BOSS_LEVEL_ROLE").count() == 2
    assert access.visible_to_none(sales, ents).count() == 1
    counts = {r.role: r.visible_rows for r in access.visible_counts(sales, ents).collect()}
    assert counts == {"PUBLIC": 6, "DEMO_ROLE": 2, "BOSS_LEVEL_ROLE": 2}
    access.register_secure_view(spark, sales, ents, view_name="made_up_secure_sales")
    spark.sql("SET VAR reader_role = 'DEMO_ROLE'")
    assert spark.table("made_up_secure_sales").count() == 2
    spark.sql("SET VAR reader_role = 'PUBLIC'")
    assert spark.table("made_up_secure_sales").count() == 6


def test_secure_view_with_a_large_entitlement_table(spark, monkeypatch):
    # made-up regions; the bound is lowered so the entitlement table counts as large and the view joins without a hint
    monkeypatch.setattr(access, "BROADCAST_ROW_LIMIT", 3)
    sales = spark.createDataFrame(
        [(f"P{i}", f"R{i % 5}", "T", 1.0, decimal.Decimal(1), None) for i in range(20)],
        "product_name string, sales_region string, sales_team string, price double, qty decimal(38,0), "
        "created_on timestamp_ntz",
    )
    ents = access.entitlements_frame(spark, [(f"R{i}", "PUBLIC" if i % 2 else "OTHER") for i in range(10)])
    access.register_secure_view(spark, sales, ents, view_name="made_up_large_secure_sales")
    spark.sql("SET VAR reader_role = 'PUBLIC'")
    view = spark.table("made_up_large_secure_sales")
    assert sorted(r.sales_region for r in view.collect()) == sorted(f"R{i % 5}" for i in range(20) if i % 5 in (1, 3))
