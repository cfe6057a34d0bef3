"""Edge cases and properties on small rows built here (names and values are made up)."""

import datetime as dt
import decimal
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from lakeops.operators.changes import change_feed, latest_per_key, merge_upsert, update_where
from lakeops.operators.graph import reachable
from lakeops.operators.ids import assign_dense_ids
from lakeops.operators.relational import join_bounded
from lakeops.plans.orders import kpi_tiles


def fresh(label="t"):
    return os.path.join(tempfile.mkdtemp(prefix="lakeops-test-", dir="/tmp"), f"{label}-{uuid.uuid4().hex[:8]}")


def test_dense_ids_match_row_number_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select(
        (F.col("id") % 97).alias("k"), (F.col("id") * 7 % 1000).alias("v"), F.col("id").alias("u")
    )
    got = assign_dense_ids(df, ["k", "v", "u"], "rid", 100)
    rows = sorted(got.collect(), key=lambda r: r.rid)
    assert [r.rid for r in rows] == list(range(101, 5101))
    assert [(r.k, r.v, r.u) for r in rows] == sorted((r.k, r.v, r.u) for r in df.collect())


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert assign_dense_ids(df, ["a"], "rid").count() == 0


DIM = "id bigint, customer_name string, customer_address string, customer_postal_code string, loaded_at timestamp_ntz"
VALUES = ["customer_name", "customer_address", "customer_postal_code"]
T = dt.datetime(2021, 9, 1)


def staged(spark, rows):
    return spark.createDataFrame(rows, DIM)


def test_latest_per_key_ties_and_nulls(spark):
    rows = [
        (1, "a", "x", "1", T),
        (1, "b", "x", "1", T),  # tie on loaded_at: greater name wins
        (2, "old", "x", "1", T),
        (2, None, None, None, T + dt.timedelta(1)),  # later update to null wins
        (None, "nokey", "x", "1", T),
    ]
    got = {r.id: (r.customer_name, r.customer_address) for r in latest_per_key(staged(spark, rows), "id", "loaded_at", VALUES).collect()}
    assert got == {1: ("b", "x"), 2: (None, None)}


def _merge(spark, target_rows, source_rows, only_newer=False):
    tgt = latest_per_key(staged(spark, target_rows), "id", "loaded_at", VALUES).withColumn(
        "modified_ts", F.lit(dt.datetime(2021, 1, 1)).cast("timestamp_ntz")
    )
    src = latest_per_key(staged(spark, source_rows), "id", "loaded_at", VALUES)
    return merge_upsert(tgt, src, "id", VALUES, F.lit(dt.datetime(2021, 2, 2)), only_newer=only_newer)


def test_merge_updates_to_null_inserts_and_keeps_stamp(spark):
    target = [(1, "a", "x", "1", T), (2, "b", "y", "2", T)]
    source = [(1, None, "x2", None, T + dt.timedelta(1)), (3, "c", "z", "3", T + dt.timedelta(1))]
    out = {r.id: r for r in _merge(spark, target, source).collect()}
    assert (out[1].customer_name, out[1].customer_address, out[1].customer_postal_code) == (None, "x2", None)
    assert out[1].modified_ts == dt.datetime(2021, 1, 1)
    assert out[2].customer_name == "b"
    assert out[3].modified_ts == dt.datetime(2021, 2, 2)


def test_merge_twice_equals_once(spark):
    target = [(1, "a", "x", "1", T)]
    source = [(1, "n", "m", "p", T + dt.timedelta(1)), (4, "d", "e", "f", T)]
    once = _merge(spark, target, source)
    src = latest_per_key(staged(spark, source), "id", "loaded_at", VALUES)
    twice = merge_upsert(once, src, "id", VALUES, F.lit(dt.datetime(2021, 3, 3)))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_merge_only_newer_ignores_older_rows(spark):
    target = [(1, "new", "x", "1", T + dt.timedelta(5))]
    source = [(1, "old", "x", "1", T)]
    out = _merge(spark, target, source, only_newer=True).collect()
    assert out[0].customer_name == "new"


def test_change_feed_applied_to_before_gives_after(spark):
    before = staged(spark, [(1, "a", "x", "1", T), (2, "b", None, "2", T), (3, "c", "z", "3", T), (5, "e", "e", "e", T)])
    after = staged(spark, [(1, "a", "x", "1", T), (2, "b", "", "2", T), (4, "d", "w", "4", T), (5, "e", "e", "e", T)])
    feed = change_feed(before, after, "id", VALUES).collect()
    got = {(r.id, r.action, r.is_update) for r in feed}
    assert got == {(2, "DELETE", True), (2, "INSERT", True), (3, "DELETE", False), (4, "INSERT", False)}
    state = {r.id: (r.customer_name, r.customer_address, r.customer_postal_code) for r in before.collect()}
    for r in sorted(feed, key=lambda r: r.action):  # deletes before inserts
        if r.action == "DELETE":
            del state[r.id]
        else:
            state[r.id] = (r.customer_name, r.customer_address, r.customer_postal_code)
    assert state == {r.id: (r.customer_name, r.customer_address, r.customer_postal_code) for r in after.collect()}


def test_update_reads_old_row(spark):
    df = spark.createDataFrame([(1, "a", "b"), (2, "c", "d")], "id int, x string, y string")
    out = update_where(df, F.col("id") == 1, {"x": F.col("y"), "y": F.col("x")}).orderBy("id").collect()
    assert [tuple(r) for r in out] == [(1, "b", "a"), (2, "c", "d")]


def test_reachable_shortest_depth_and_cycles(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3), (3, 4), (4, 4)], "src long, dst long")
    seeds = spark.createDataFrame([(1, 1)], "root long, node long")
    got = {(r.node, r.depth) for r in reachable(edges, seeds, ["root"]).collect()}
    assert got == {(1, 0), (2, 1), (3, 1), (4, 2)}
    no_seed = {(r.node, r.depth) for r in reachable(edges, seeds, ["root"], include_seed=False).collect()}
    assert (1, 2) in no_seed  # reached again only through the cycle 1 -> 3 -> 1
    one_step = {(r.node, r.depth) for r in reachable(edges, seeds, ["root"], max_depth=1).collect()}
    assert one_step == {(1, 0), (2, 1), (3, 1)}



def _python_bfs(edges, seeds, include_seed):
    out = set()
    for root, start in seeds:
        seen = {start: 0} if include_seed else {}
        frontier, depth = {start}, 0
        while frontier:
            depth += 1
            nxt = {d for s, d in edges if s in frontier and d is not None} - set(seen)
            seen.update({n: depth for n in nxt})
            frontier = nxt
        out |= {(root, n, d) for n, d in seen.items()}
    return out


@pytest.mark.parametrize("seed", [3, 11, 29])
def test_reachable_matches_python_bfs(spark, seed):
    import random

    rng = random.Random(seed)
    nodes = list(range(12))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(18)]
    edges += [edges[0], (None, 3), (4, None)]  # a repeated edge and edges with a missing end
    seeds = [(r, rng.choice(nodes)) for r in range(4)] + [(9, 11), (9, 11)]
    e = spark.createDataFrame(edges, "src long, dst long")
    s = spark.createDataFrame(seeds, "root long, node long")
    for include_seed in (True, False):
        got = {(r.root, r.node, r.depth) for r in reachable(e, s, ["root"], include_seed=include_seed).collect()}
        assert got == _python_bfs(edges, set(seeds), include_seed)


def test_reachable_without_edges(spark):
    e = spark.createDataFrame([], "src long, dst long")
    s = spark.createDataFrame([(1, 5)], "root long, node long")
    assert {(r.node, r.depth) for r in reachable(e, s, ["root"]).collect()} == {(5, 0)}
    assert reachable(e, s, ["root"], include_seed=False).count() == 0


def test_kpi_tiles_format(spark):
    kpis = spark.createDataFrame(
        [(3, 12.345, -2.005, None, decimal.Decimal("-1234.50"))],
        "order_count bigint, pct_above_budget double, avg_employee_paid_above_budget double, "
        "pct_paid_by_employees double, total_spend decimal(28,2)",
    )
    got = [r.value_text for r in kpi_tiles(kpis).orderBy("tile_no").collect()]
    assert got == ["3", "12.35%", "-$2.01", None, "-$1234.50"]


def test_dense_ids_on_sampled_range_partitioning(spark):
    from pyspark.sql import Window

    n = 300_000
    df = spark.range(0, n, numPartitions=40).select((F.hash("id") % 1000).alias("k"), F.col("id"))
    got = assign_dense_ids(df, ["k", "id"], "rid")
    expected = df.withColumn("want", F.row_number().over(Window.orderBy("k", "id")))  # single task, test only
    joined = got.join(expected, ["k", "id"])
    assert joined.count() == n
    assert joined.where(F.col("rid") != F.col("want")).count() == 0


def test_exists_gates(spark):
    from lakeops.operators.relational import exists_gate, not_exists_gate

    rows = spark.createDataFrame([(1,), (2,)], "a int")
    some = spark.createDataFrame([(9,), (9,)], "b int")
    none = spark.createDataFrame([], "b int")
    assert exists_gate(rows, some).count() == 2
    assert exists_gate(rows, none).count() == 0
    assert not_exists_gate(rows, some).count() == 0
    assert not_exists_gate(rows, none).count() == 2


def test_append_numbered_continues_after_the_maximum(spark):
    from lakeops.plans.querylog import append_numbered

    table = fresh("seq")
    row = spark.createDataFrame([("RUN",)], "row_status string")
    assert append_numbered(spark, table, row, ["row_status"], "row_option") == 1
    assert append_numbered(spark, table, row, ["row_status"], "row_option") == 2
    assert sorted(r.row_option for r in spark.read.parquet(table).collect()) == [1, 2]
    two = spark.createDataFrame([("A",), ("B",)], "row_status string")
    assert append_numbered(spark, table, two, ["row_status"], "row_option", step=5) == 7
    got = {r.row_status: r.row_option for r in spark.read.parquet(table).where("row_option > 2").collect()}
    assert got == {"A": 7, "B": 12}


def test_bounded_join_broadcasts_only_within_the_bound(spark):
    big = spark.range(0, 200).select((F.col("id") % 7).alias("k"), "id")
    small = spark.createDataFrame([(1,), (3,), (3,), (None,)], "k long")
    want = {r.id for r in big.collect() if r.k in (1, 3)}
    within = join_bounded(big, small, "k", "left_semi", max_rows=10)
    beyond = join_bounded(big, small, "k", "left_semi", max_rows=2)
    assert {r.id for r in within.collect()} == want == {r.id for r in beyond.collect()}
    plan = spark._jvm.PythonSQLUtils.explainString(within._jdf.queryExecution(), "simple")
    assert "BroadcastHashJoin" in plan
    anti = join_bounded(big, small, "k", "left_anti", max_rows=2)
    assert {r.id for r in anti.collect()} == {r.id for r in big.collect()} - want
