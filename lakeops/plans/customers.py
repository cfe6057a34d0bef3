"""Customer dimension kept current from staged loads: snapshots, merges, diffs, updates.

The dimension holds one row per customer id: the values of its latest
staged row (greatest ``loaded_at``; ties by the greatest values, nulls
lowest), so an update to NULL wins like any other. Rows without an id never
reach the dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions.time import timestamp_literal
from lakeops.operators.changes import (
    CUSTOMER_KEY,
    CUSTOMER_VALUES,
    filter_changes,
    latest_per_key,
    merge_upsert,
    update_where,
)
from lakeops.sources.tables import read_table
from lakeops.sources.versions import latest_version, read_version, write_version

DIMENSION_COLUMNS = [CUSTOMER_KEY, *CUSTOMER_VALUES, "modified_ts"]
T0 = dt.datetime(2021, 9, 20)
T1 = dt.datetime(2021, 9, 25)


def dimension_as_of(staging: DataFrame, until=None, stamp=None) -> DataFrame:
    """The dimension built from staged rows loaded at or before ``until`` (all rows if None).

    ``modified_ts`` is ``stamp`` when given; the internal ``_version`` is kept for merges.
    """
    rows = staging if until is None else staging.where(F.col("loaded_at") <= timestamp_literal(until))
    latest = latest_per_key(rows, CUSTOMER_KEY, "loaded_at", CUSTOMER_VALUES)
    return latest.withColumn("modified_ts", timestamp_literal(stamp) if stamp is not None else F.lit(None).cast("timestamp_ntz"))


def staged_between(staging: DataFrame, t0, t1) -> DataFrame:
    """Source of one merge: rows with t0 < loaded_at <= t1 and an id, reduced to one per id."""
    window = staging.where((F.col("loaded_at") > timestamp_literal(t0)) & (F.col("loaded_at") <= timestamp_literal(t1)))
    return latest_per_key(window, CUSTOMER_KEY, "loaded_at", CUSTOMER_VALUES)


def merge_into_table(spark: SparkSession, table_root: str, source: DataFrame, run_time) -> DataFrame:
    """Merge a reduced source into the dimension table and write the result as its next version."""
    current = read_version(spark, table_root)
    n = latest_version(spark, table_root)
    merged = merge_upsert(current, source, CUSTOMER_KEY, CUSTOMER_VALUES, timestamp_literal(run_time))
    write_version(merged, table_root, 0 if n is None else n + 1)
    return read_version(spark, table_root)


def update_table(spark: SparkSession, table_root: str, ids: Sequence[int], name: str, address: str) -> DataFrame:
    """Set name and address for the listed ids as a rewrite of the dimension table."""
    current = read_version(spark, table_root)
    n = latest_version(spark, table_root)
    changed = update_where(
        current,
        F.col(CUSTOMER_KEY).isin(list(ids)),
        {"customer_name": F.lit(name), "customer_address": F.lit(address)},
    )
    write_version(changed, table_root, n + 1)
    return read_version(spark, table_root)


def changes_between(staging: DataFrame, t0, t1) -> DataFrame:
    """Net changes of the dimension between its states at t0 and t1, from one aggregation.

    Each id's state at t0 and at t1 are two conditional maxima over its rows,
    computed in the same pass (one shuffle, partial aggregation map-side), so
    no snapshot is materialized and no join is needed.
    """
    version = F.struct(F.col("loaded_at"), *[F.col(v) for v in CUSTOMER_VALUES])
    per_id = (
        staging.where(F.col(CUSTOMER_KEY).isNotNull() & (F.col("loaded_at") <= timestamp_literal(t1)))
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.max(F.when(F.col("loaded_at") <= timestamp_literal(t0), version)).alias("b"),
            F.max(version).alias("a"),
        )
    )
    in_b, in_a = F.col("b").isNotNull(), F.col("a").isNotNull()
    same = F.lit(True)
    for v in CUSTOMER_VALUES:
        same = same & F.col(f"b.{v}").eqNullSafe(F.col(f"a.{v}"))

    def row(side: str, action: str, is_update):
        return F.struct(
            F.col(CUSTOMER_KEY).alias(CUSTOMER_KEY),
            F.lit(action).alias("action"),
            F.lit(is_update).alias("is_update"),
            *[F.col(f"{side}.{v}").alias(v) for v in CUSTOMER_VALUES],
        )

    events = (
        F.when(in_a & ~in_b, F.array(row("a", "INSERT", False)))
        .when(in_b & ~in_a, F.array(row("b", "DELETE", False)))
        .when(in_a & in_b & ~same, F.array(row("b", "DELETE", True), row("a", "INSERT", True)))
    )
    return per_id.select(F.explode(events).alias("c")).select("c.*")


def dimension_history(staging: DataFrame) -> DataFrame:
    """Every version of each customer: id, version (from 1), its values, valid_from and valid_to (null while current).

    Staged rows of one id and load time are first reduced to the one that wins,
    so the order, grouping and repetition of rows don't matter, and the windows
    see at most one row per load of an id. A version begins where the values
    differ from those before, nulls being equal.
    """
    values = F.struct(*CUSTOMER_VALUES)
    states = staging.where(F.col(CUSTOMER_KEY).isNotNull()).groupBy(CUSTOMER_KEY, "loaded_at").agg(F.max(values).alias("state"))
    in_time = Window.partitionBy(CUSTOMER_KEY).orderBy("loaded_at")
    before = F.lag("state").over(in_time)
    begun = states.withColumn("begins", before.isNull() | ~before.eqNullSafe(F.col("state"))).where("begins")
    return begun.select(
        CUSTOMER_KEY,
        F.row_number().over(in_time).cast("bigint").alias("version"),
        *[F.col(f"state.{v}").alias(v) for v in CUSTOMER_VALUES],
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_time).alias("valid_to"),
    )


def customer_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Full history of the customer dimension, to look up what was known of a customer at any time."""
    return dimension_history(read_table(spark, root, "customer_staging"))


def customer_change_feed(spark: SparkSession, root: str, t0=T0, t1=T1) -> DataFrame:
    """Net changes of the dimension between its states at t0 and t1."""
    return changes_between(read_table(spark, root, "customer_staging"), t0, t1)


def customer_updates_only(spark: SparkSession, root: str, t0=T0, t1=T1, kind: str = "updates") -> DataFrame:
    """Only the update pairs (or only the deletes) of the change feed."""
    return filter_changes(customer_change_feed(spark, root, t0, t1), kind)


def postal_code_repairs(staging: DataFrame, width: int = 5) -> DataFrame:
    """Staged postal codes that lost leading zeros when they travelled as integers.

    A code made only of 1 to ``width - 1`` digits is padded back to ``width``
    digits; one row per distinct (id, code) needing repair, with the number of
    staged rows carrying it.
    """
    code = F.col("customer_postal_code")
    short = code.rlike(f"^[0-9]{{1,{width - 1}}}$")
    return (
        staging.where(short)
        .groupBy("id", "customer_postal_code")
        .agg(F.count(F.lit(1)).alias("staged_rows"))
        .select("id", "customer_postal_code", F.lpad(code, width, "0").alias("repaired_postal_code"), "staged_rows")
    )


def customer_postal_code_repair(spark: SparkSession, root: str) -> DataFrame:
    """Postal codes in the staging table to pad back to five digits."""
    return postal_code_repairs(read_table(spark, root, "customer_staging"))


def replayed_batches(staging: DataFrame) -> DataFrame:
    """Load batches holding rows that landed more than once, identical in every column.

    Two aggregations, both combined map-side: copies collapse per distinct
    row, then the distinct rows sum up per batch, so even a batch holding
    most of the table reaches the last shuffle as one row per task.
    """
    per_row = staging.groupBy(*staging.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy("batch_id")
        .agg(
            F.sum("_copies").alias("staged_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum(F.col("_copies") - 1).alias("repeated_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("repeated_rows") > 0)
    )


def staging_batch_replays(spark: SparkSession, root: str) -> DataFrame:
    """Load QA: staging batches that landed twice (or more), with how many of their rows are repeated copies."""
    return replayed_batches(read_table(spark, root, "customer_staging"))


CUSTOMER_POSTAL_CODE_REPAIR_SQL = """
SELECT id, customer_postal_code, lpad(customer_postal_code, 5, '0') AS repaired_postal_code, COUNT(*) AS staged_rows
FROM customer_staging WHERE regexp_full_match(customer_postal_code, '[0-9]{1,4}')
GROUP BY 1, 2
"""

_DIM_SQL = """
SELECT id, customer_name, customer_address, customer_postal_code FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY loaded_at DESC, customer_name DESC NULLS LAST,
         customer_address DESC NULLS LAST, customer_postal_code DESC NULLS LAST) AS rn
  FROM customer_staging WHERE id IS NOT NULL AND loaded_at <= {until}) WHERE rn = 1
"""

CUSTOMER_DIMENSION_HISTORY_SQL = """
WITH loads AS (
  SELECT id, loaded_at, customer_name, customer_address, customer_postal_code, ROW_NUMBER() OVER (PARTITION BY id, loaded_at
         ORDER BY customer_name DESC NULLS LAST, customer_address DESC NULLS LAST, customer_postal_code DESC NULLS LAST) AS nth
  FROM customer_staging WHERE id IS NOT NULL),
states AS (
  SELECT *, LAG(loaded_at) OVER w IS NULL OR LAG(customer_name) OVER w IS DISTINCT FROM customer_name
            OR LAG(customer_address) OVER w IS DISTINCT FROM customer_address
            OR LAG(customer_postal_code) OVER w IS DISTINCT FROM customer_postal_code AS begins
  FROM loads WHERE nth = 1 WINDOW w AS (PARTITION BY id ORDER BY loaded_at))
SELECT id, ROW_NUMBER() OVER w AS version, customer_name, customer_address, customer_postal_code,
       loaded_at AS valid_from, LEAD(loaded_at) OVER w AS valid_to
FROM states WHERE begins WINDOW w AS (PARTITION BY id ORDER BY loaded_at)
"""

CUSTOMER_CHANGE_FEED_SQL = f"""
WITH b AS ({_DIM_SQL.format(until="TIMESTAMP '2021-09-20 00:00:00'")}),
a AS ({_DIM_SQL.format(until="TIMESTAMP '2021-09-25 00:00:00'")}),
j AS (SELECT b.id AS b_id, b.customer_name AS b_n, b.customer_address AS b_a, b.customer_postal_code AS b_p,
             a.id AS a_id, a.customer_name AS a_n, a.customer_address AS a_a, a.customer_postal_code AS a_p
      FROM b FULL OUTER JOIN a ON b.id = a.id)
SELECT a_id AS id, 'INSERT' AS action, FALSE AS is_update, a_n AS customer_name, a_a AS customer_address, a_p AS customer_postal_code
  FROM j WHERE b_id IS NULL
UNION ALL SELECT b_id, 'DELETE', FALSE, b_n, b_a, b_p FROM j WHERE a_id IS NULL
UNION ALL SELECT b_id, 'DELETE', TRUE, b_n, b_a, b_p FROM j
  WHERE a_id IS NOT NULL AND b_id IS NOT NULL AND (b_n IS DISTINCT FROM a_n OR b_a IS DISTINCT FROM a_a OR b_p IS DISTINCT FROM a_p)
UNION ALL SELECT a_id, 'INSERT', TRUE, a_n, a_a, a_p FROM j
  WHERE a_id IS NOT NULL AND b_id IS NOT NULL AND (b_n IS DISTINCT FROM a_n OR b_a IS DISTINCT FROM a_a OR b_p IS DISTINCT FROM a_p)
"""

CUSTOMER_UPDATES_ONLY_SQL = f"SELECT * FROM ({CUSTOMER_CHANGE_FEED_SQL}) WHERE is_update"

DIMENSION_SQL_TEMPLATE = _DIM_SQL

STAGING_BATCH_REPLAYS_SQL = """
WITH per_row AS (
  SELECT batch_id, loaded_at, COUNT(*) AS copies FROM customer_staging
  GROUP BY id, customer_name, customer_address, customer_postal_code, batch_id, loaded_at)
SELECT batch_id, SUM(copies)::BIGINT AS staged_rows, COUNT(*) AS distinct_rows, SUM(copies - 1)::BIGINT AS repeated_rows,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM per_row GROUP BY batch_id HAVING SUM(copies - 1) > 0
"""
