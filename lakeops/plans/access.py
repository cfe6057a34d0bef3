"""Row-level access and grant analysis.

A secure view shows a sales row only if the region is entitled to the
reader's current role (no inheritance). The grant jobs compute, from the
account's grant table, which roles each principal holds (transitively),
which objects schema-wide grants cover, and the effective privileges that
result. These are analyses of grant data; they do not enforce anything.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.functions.time import timestamp_literal
from lakeops.operators.graph import reachable
from lakeops.operators.relational import BROADCAST_ROW_LIMIT, join_bounded
from lakeops.sources.tables import read_table

DEFAULT_ENTITLEMENTS = [
    ("NORTH AMERICA", "PUBLIC"),
    ("EMEA", "PUBLIC"),
    ("APAC", "REGION_ANALYST"),
    ("LATAM", "sales_lead"),
    ("LATAM", "SALES_LEAD"),
]
ENTITLEMENT_DDL = "access_ref string, access_role string"

# Privileges that ownership and ALL PRIVILEGES imply on a table or view.
IMPLIED_BY_OWNERSHIP = ["OWNERSHIP", "SELECT", "INSERT", "UPDATE", "DELETE"]
IMPLIED_BY_ALL = ["SELECT", "INSERT", "UPDATE", "DELETE"]


def entitlements_frame(spark: SparkSession, rows: Sequence[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rows), ENTITLEMENT_DDL)


# --- row access ------------------------------------------------------------


def visible_to(sales: DataFrame, entitlements: DataFrame, role) -> DataFrame:
    """Sales rows whose region is entitled to ``role`` (stored roles compared upper-cased).

    The entitlement refs are broadcast only after a bounded count shows they
    are small; a large entitlement table joins by shuffle instead.
    """
    refs = entitlements.where(F.upper(F.col("access_role")) == role).select("access_ref").distinct()
    return join_bounded(sales, refs, sales["sales_region"] == refs["access_ref"], "left_semi")


def register_secure_view(
    spark: SparkSession, sales: DataFrame, entitlements: DataFrame, view_name: str = "secure_regional_sales",
    role_variable: str = "reader_role",
) -> None:
    """A temporary view whose rows depend on the session variable ``role_variable``.

    Readers set the role with ``SET VAR reader_role = 'EMEA_ROLE'`` and select from the view.
    """
    spark.sql(f"DECLARE OR REPLACE VARIABLE {role_variable} STRING DEFAULT 'PUBLIC'")
    sales.createOrReplaceTempView(f"_{view_name}_rows")
    entitlements.createOrReplaceTempView(f"_{view_name}_entitlements")
    # The entitlement list is broadcast only if a bounded count shows it is small.
    small = entitlements.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    hint = "/*+ BROADCAST(e) */ " if small else ""
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW {view_name} AS
            SELECT {hint}s.* FROM _{view_name}_rows s
            LEFT SEMI JOIN _{view_name}_entitlements e
              ON s.sales_region = e.access_ref AND upper(e.access_role) = {role_variable}"""
    )


def visible_to_none(sales: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Rows whose region matches no entitlement (null regions included)."""
    refs = entitlements.select("access_ref").distinct()
    return join_bounded(sales, refs, sales["sales_region"] == refs["access_ref"], "left_anti")


def near_miss_regions(sales: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Regions no entitlement matches as stored, but one would after trimming and upper-casing.

    Their rows are hidden from every role only by spelling. Sales are
    counted per stored region first (map-side), so the joins pair a handful
    of region counts with the entitlement list, never sales rows.
    """
    per_region = sales.where(F.col("sales_region").isNotNull()).groupBy("sales_region").agg(
        F.count(F.lit(1)).alias("sales_rows")
    )
    refs = entitlements.select("access_ref").distinct()
    unmatched = per_region.join(refs, per_region["sales_region"] == refs["access_ref"], "left_anti")
    normalized_refs = entitlements.select(
        F.upper(F.trim(F.col("access_ref"))).alias("normalized_region"), F.upper(F.col("access_role")).alias("role")
    )
    return (
        unmatched.withColumn("normalized_region", F.upper(F.trim(F.col("sales_region"))))
        .join(normalized_refs, "normalized_region")
        .groupBy("sales_region", "normalized_region", "sales_rows")
        .agg(F.count_distinct("role").alias("roles_after_cleanup"))
    )


def visible_counts(sales: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Rows each listed role can see. Sales are counted per region first, so
    the join pairs region counts with entitlements instead of sales rows."""
    per_region = sales.where(F.col("sales_region").isNotNull()).groupBy("sales_region").agg(
        F.count(F.lit(1)).alias("n")
    )
    ents = entitlements.select(F.upper(F.col("access_role")).alias("role"), "access_ref").distinct()
    roles = ents.select("role").distinct()
    seen = ents.join(per_region, ents["access_ref"] == per_region["sales_region"]).groupBy("role").agg(
        F.sum("n").alias("visible_rows")
    )
    return roles.join(seen, "role", "left").select(
        "role", F.coalesce(F.col("visible_rows"), F.lit(0)).cast("bigint").alias("visible_rows")
    )


# --- grants ----------------------------------------------------------------


def role_edges(grants: DataFrame) -> DataFrame:
    """(grantee kind, grantee, role): active USAGE grants of roles."""
    return (
        grants.where(
            (F.col("granted_on") == "ROLE") & (F.col("privilege") == "USAGE") & F.col("deleted_on").isNull()
        )
        .select(F.col("granted_to").alias("kind"), F.col("grantee_name").alias("grantee"), F.col("name").alias("role"))
        .distinct()
    )


def closure(grants: DataFrame) -> DataFrame:
    """(principal_kind, principal, role, depth): roles held directly (1) or by inheritance."""
    edges = role_edges(grants)
    # A node is (kind, name); a grant leads from the grantee to ('ROLE', role).
    steps = edges.select(
        F.struct(F.col("kind"), F.col("grantee")).alias("src"),
        F.struct(F.lit("ROLE").alias("kind"), F.col("role").alias("grantee")).alias("dst"),
    )
    seeds = edges.select(
        F.col("kind").alias("principal_kind"),
        F.col("grantee").alias("principal"),
        F.struct(F.col("kind"), F.col("grantee")).alias("node"),
    )
    held = reachable(steps, seeds, ["principal_kind", "principal"], include_seed=False)
    return held.select(
        "principal_kind", "principal", F.col("node.grantee").alias("role"), F.col("depth").cast("int").alias("depth")
    )


def grant_objects(grants: DataFrame) -> DataFrame:
    """Tables and views known from their ownership grants, created at the earliest such grant."""
    return (
        grants.where((F.col("privilege") == "OWNERSHIP") & F.col("granted_on").isin("TABLE", "VIEW"))
        .groupBy("granted_on", "name", "table_catalog", "table_schema")
        .agg(F.min("created_on").alias("created_at"))
    )


def expanded_grants(grants: DataFrame) -> DataFrame:
    """Active role grants on tables and views, one row per covered object.

    Carries the object's database and schema for the usage check.
    """
    active = grants.where(
        F.col("granted_on").isin("TABLE", "VIEW") & (F.col("granted_to") == "ROLE") & F.col("deleted_on").isNull()
    )
    one = active.where(F.col("scope") == "ONE").select(
        F.col("grantee_name").alias("role"),
        "privilege",
        F.col("granted_on").alias("object_kind"),
        F.col("name").alias("object_name"),
        "table_catalog",
        "table_schema",
    )
    wide = active.where(F.col("scope").isin("ALL", "FUTURE")).alias("g")
    objects = grant_objects(grants).alias("o")
    covered = wide.join(
        objects,
        (F.col("g.granted_on") == F.col("o.granted_on"))
        & (F.col("g.table_catalog") == F.col("o.table_catalog"))
        & (F.col("g.table_schema") == F.col("o.table_schema")),
    ).where(
        ((F.col("g.scope") == "ALL") & (F.col("o.created_at") <= F.col("g.created_on")))
        | ((F.col("g.scope") == "FUTURE") & (F.col("o.created_at") > F.col("g.created_on")))
    ).select(
        F.col("g.grantee_name").alias("role"),
        F.col("g.privilege").alias("privilege"),
        F.col("o.granted_on").alias("object_kind"),
        F.col("o.name").alias("object_name"),
        F.col("o.table_catalog").alias("table_catalog"),
        F.col("o.table_schema").alias("table_schema"),
    )
    return one.unionByName(covered).distinct()


def rights_with_usage(grants: DataFrame) -> DataFrame:
    """Every (principal, privilege, object) that held roles grant, with flags for usage on its database and schema.

    The usage facts are reduced to one row per (principal, container) before
    they meet the rights, and attached with left joins, so each right is
    checked without multiplying rows.
    """
    held = closure(grants).select("principal_kind", "principal", "role")
    roles = grants.where(F.col("granted_to") == "ROLE").select(F.col("grantee_name").alias("role")).unionByName(
        grants.where(F.col("granted_on") == "ROLE").select(F.col("name").alias("role"))
    ).distinct()
    held = held.unionByName(
        roles.select(F.lit("ROLE").alias("principal_kind"), F.col("role").alias("principal"), "role")
    ).distinct()
    objs = expanded_grants(grants)
    implied = (
        F.when(F.col("privilege") == "OWNERSHIP", F.array(*[F.lit(p) for p in IMPLIED_BY_OWNERSHIP]))
        .when(F.col("privilege") == "ALL PRIVILEGES", F.array(*[F.lit(p) for p in IMPLIED_BY_ALL]))
        .otherwise(F.array(F.col("privilege")))
    )
    rights = (
        held.join(objs, "role")
        .select(
            "principal_kind", "principal", F.explode(implied).alias("privilege"), "object_name", "table_catalog",
            "table_schema",
        )
        .distinct()
    )
    usage = grants.where(
        F.col("granted_on").isin("DATABASE", "SCHEMA")
        & F.col("privilege").isin("USAGE", "OWNERSHIP")
        & (F.col("granted_to") == "ROLE")
        & F.col("deleted_on").isNull()
    ).select(F.col("grantee_name").alias("role"), "granted_on", F.col("name").alias("container"))
    reach = held.join(usage, "role").select("principal_kind", "principal", "granted_on", "container").distinct()
    db = reach.where(F.col("granted_on") == "DATABASE").select(
        "principal_kind", "principal", F.col("container").alias("table_catalog"), F.lit(True).alias("has_database_usage")
    )
    sch = reach.where(F.col("granted_on") == "SCHEMA").select(
        "principal_kind", "principal", F.col("container").alias("_schema"), F.lit(True).alias("has_schema_usage")
    )
    checked = rights.join(db, ["principal_kind", "principal", "table_catalog"], "left")
    checked = checked.withColumn("_schema", F.concat(F.col("table_catalog"), F.lit("."), F.col("table_schema")))
    checked = checked.join(sch, ["principal_kind", "principal", "_schema"], "left")
    return checked.select(
        "principal_kind", "principal", "privilege", "object_name",
        F.coalesce(F.col("has_database_usage"), F.lit(False)).alias("has_database_usage"),
        F.coalesce(F.col("has_schema_usage"), F.lit(False)).alias("has_schema_usage"),
    )


def privileges(grants: DataFrame) -> DataFrame:
    """(principal_kind, principal, privilege, object_name) that take effect."""
    return (
        rights_with_usage(grants)
        .where(F.col("has_database_usage") & F.col("has_schema_usage"))
        .select("principal_kind", "principal", "privilege", "object_name")
        .distinct()
    )


def ineffective(grants: DataFrame) -> DataFrame:
    """Privileges granted through held roles that do not take effect for lack of usage."""
    per_right = rights_with_usage(grants).groupBy("principal_kind", "principal", "privilege", "object_name").agg(
        F.bool_or(F.col("has_database_usage") & F.col("has_schema_usage")).alias("_effective"),
        F.bool_or(~F.col("has_database_usage")).alias("missing_database_usage"),
        F.bool_or(~F.col("has_schema_usage")).alias("missing_schema_usage"),
    )
    return per_right.where(~F.col("_effective")).drop("_effective")


# What a grant gives to whom; copies of one grant share these columns.
GRANT_IDENTITY = ["privilege", "granted_on", "name", "scope", "granted_to", "grantee_name"]


def grant_drift(grants: DataFrame, before, after) -> DataFrame:
    """How each grant changed between two moments ``before`` < ``after``.

    A grant row is in force at ``t`` when it was created by ``t`` and not
    revoked by then. Per grant identity: GRANTED (in force only at the end),
    REVOKED (only at the start), REGRANTED (at both ends, revoked in between)
    and GRANTED_AND_REVOKED (at neither end, created in between). One
    aggregation per identity decides it, with no join; ``first_event`` and
    ``last_event`` bound the creations and revocations inside the period.
    """
    created, revoked = F.col("created_on"), F.col("deleted_on")
    lo, hi = timestamp_literal(before), timestamp_literal(after)

    def in_force(t):
        return (created <= t) & (revoked.isNull() | (revoked > t))

    created_inside = (created > lo) & (created <= hi)
    revoked_inside = (revoked > lo) & (revoked <= hi)
    inside = F.least(F.when(created_inside, created), F.when(revoked_inside, revoked))
    latest_inside = F.greatest(F.when(created_inside, created), F.when(revoked_inside, revoked))
    per_grant = grants.groupBy(*GRANT_IDENTITY).agg(
        F.coalesce(F.bool_or(in_force(lo)), F.lit(False)).alias("_before"),
        F.coalesce(F.bool_or(in_force(hi)), F.lit(False)).alias("_after"),
        F.count_if(created_inside).alias("_created"),
        F.count_if(revoked_inside).alias("_revoked"),
        F.min(inside).alias("first_event"),
        F.max(latest_inside).alias("last_event"),
    )
    change = (
        F.when(~F.col("_before") & F.col("_after"), "GRANTED")
        .when(F.col("_before") & ~F.col("_after"), "REVOKED")
        .when(F.col("_before") & F.col("_after") & (F.col("_revoked") > 0), "REGRANTED")
        .when(~F.col("_before") & ~F.col("_after") & (F.col("_created") > 0), "GRANTED_AND_REVOKED")
    )
    return (
        per_grant.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(*GRANT_IDENTITY, "change", "first_event", "last_event")
    )


# --- jobs ------------------------------------------------------------------


def row_access_filter(
    spark: SparkSession, root: str, role: str = "PUBLIC", entitlements: Sequence[tuple[str, str]] = DEFAULT_ENTITLEMENTS
) -> DataFrame:
    """Sales rows visible to one role, read through a secure view that takes the role."""
    register_secure_view(spark, read_table(spark, root, "regional_sales"), entitlements_frame(spark, entitlements))
    spark.sql("SET VAR reader_role = :role", args={"role": role})
    return spark.table("secure_regional_sales")


def sales_visible_to_none(
    spark: SparkSession, root: str, entitlements: Sequence[tuple[str, str]] = DEFAULT_ENTITLEMENTS
) -> DataFrame:
    """Entitlement audit: rows no listed role can see."""
    return visible_to_none(read_table(spark, root, "regional_sales"), entitlements_frame(spark, entitlements))


def sales_region_near_misses(
    spark: SparkSession, root: str, entitlements: Sequence[tuple[str, str]] = DEFAULT_ENTITLEMENTS
) -> DataFrame:
    """Entitlement audit: regions hidden from every role only by case or stray spaces, with their row counts."""
    return near_miss_regions(read_table(spark, root, "regional_sales"), entitlements_frame(spark, entitlements))


def visible_rows_per_role(
    spark: SparkSession, root: str, entitlements: Sequence[tuple[str, str]] = DEFAULT_ENTITLEMENTS
) -> DataFrame:
    """Rows each listed role's secure view shows."""
    return visible_counts(read_table(spark, root, "regional_sales"), entitlements_frame(spark, entitlements))


def role_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every role each user or role holds, with the shortest inheritance depth."""
    return closure(read_table(spark, root, "grants"))


def expand_grants(spark: SparkSession, root: str) -> DataFrame:
    """Schema-wide grants turned into one row per covered table or view."""
    return expanded_grants(read_table(spark, root, "grants")).select("role", "privilege", "object_kind", "object_name")


def effective_privileges(spark: SparkSession, root: str) -> DataFrame:
    """What each principal may do on each object, given usage on its database and schema."""
    return privileges(read_table(spark, root, "grants"))


def ineffective_grants(spark: SparkSession, root: str) -> DataFrame:
    """Grant audit: privileges principals hold on paper that fail for lack of database or schema usage."""
    return ineffective(read_table(spark, root, "grants"))


def grant_drift_report(
    spark: SparkSession, root: str, before=dt.datetime(2022, 1, 1), after=dt.datetime(2023, 1, 1)
) -> DataFrame:
    """Grant audit: grants added, revoked or re-granted between two dates, as a change feed over grants."""
    return grant_drift(read_table(spark, root, "grants"), before, after)


def task_dependents(spark: SparkSession, root: str, roots: Sequence[int] = (1,), recursive: bool = True) -> DataFrame:
    """Dependents of jobs in a job graph where each part key's predecessor is key div 2."""
    parts = read_table(spark, root, "part").where(F.col("p_partkey") > 0)
    edges = parts.select(
        F.expr("p_partkey div 2").cast("bigint").alias("src"), F.col("p_partkey").cast("bigint").alias("dst")
    )
    seeds = spark.createDataFrame([(int(r), int(r)) for r in roots], "root bigint, node bigint")
    found = reachable(edges, seeds, ["root"], include_seed=True, max_depth=None if recursive else 1)
    return found.select("root", F.col("node").alias("task"), F.col("depth").cast("int").alias("depth"))


# --- reference SQL (DuckDB) for the default parameters ------------------------

_ENTITLEMENTS_SQL = """(VALUES ('NORTH AMERICA', 'PUBLIC'), ('EMEA', 'PUBLIC'), ('APAC', 'REGION_ANALYST'),
        ('LATAM', 'sales_lead'), ('LATAM', 'SALES_LEAD')) AS e(access_ref, access_role)"""

ROW_ACCESS_FILTER_SQL = f"""
SELECT * FROM regional_sales s
WHERE s.sales_region IN (SELECT access_ref FROM {_ENTITLEMENTS_SQL} WHERE upper(access_role) = 'PUBLIC')
"""

SALES_VISIBLE_TO_NONE_SQL = f"""
SELECT * FROM regional_sales s
WHERE NOT EXISTS (SELECT 1 FROM {_ENTITLEMENTS_SQL} WHERE e.access_ref = s.sales_region)
"""

VISIBLE_ROWS_PER_ROLE_SQL = f"""
WITH e AS (SELECT DISTINCT upper(access_role) AS role, access_ref FROM {_ENTITLEMENTS_SQL})
SELECT r.role, COALESCE(SUM(CASE WHEN s.sales_region IS NOT NULL THEN 1 ELSE 0 END), 0)::BIGINT AS visible_rows
FROM (SELECT DISTINCT role FROM e) r
LEFT JOIN e ON e.role = r.role
LEFT JOIN regional_sales s ON s.sales_region = e.access_ref
GROUP BY r.role
"""

ROLE_CLOSURE_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT granted_to AS kind, grantee_name AS grantee, name AS role FROM grants
  WHERE granted_on = 'ROLE' AND privilege = 'USAGE' AND deleted_on IS NULL),
walk(principal_kind, principal, role, depth) AS (
  SELECT kind, grantee, role, 1 FROM edges
  UNION
  SELECT w.principal_kind, w.principal, e.role, w.depth + 1
  FROM walk w JOIN edges e ON e.kind = 'ROLE' AND e.grantee = w.role)
SELECT principal_kind, principal, role, MIN(depth)::INTEGER AS depth FROM walk GROUP BY 1, 2, 3
"""

EXPAND_GRANTS_SQL = """
WITH objects AS (
  SELECT granted_on, name, table_catalog, table_schema, MIN(created_on) AS created_at FROM grants
  WHERE privilege = 'OWNERSHIP' AND granted_on IN ('TABLE', 'VIEW') GROUP BY 1, 2, 3, 4),
g AS (SELECT * FROM grants WHERE granted_on IN ('TABLE', 'VIEW') AND granted_to = 'ROLE' AND deleted_on IS NULL)
SELECT DISTINCT grantee_name AS role, privilege, granted_on AS object_kind, name AS object_name FROM g WHERE scope = 'ONE'
UNION
SELECT DISTINCT g.grantee_name, g.privilege, o.granted_on, o.name FROM g JOIN objects o
  ON g.granted_on = o.granted_on AND g.table_catalog = o.table_catalog AND g.table_schema = o.table_schema
WHERE (g.scope = 'ALL' AND o.created_at <= g.created_on) OR (g.scope = 'FUTURE' AND o.created_at > g.created_on)
"""

EFFECTIVE_PRIVILEGES_SQL = f"""
WITH closure AS ({ROLE_CLOSURE_SQL}),
roles AS (SELECT grantee_name AS role FROM grants WHERE granted_to = 'ROLE'
          UNION SELECT name FROM grants WHERE granted_on = 'ROLE'),
held AS (SELECT principal_kind, principal, role FROM closure
         UNION SELECT 'ROLE', role, role FROM roles),
objects AS (
  SELECT granted_on, name, table_catalog, table_schema, MIN(created_on) AS created_at FROM grants
  WHERE privilege = 'OWNERSHIP' AND granted_on IN ('TABLE', 'VIEW') GROUP BY 1, 2, 3, 4),
g AS (SELECT * FROM grants WHERE granted_on IN ('TABLE', 'VIEW') AND granted_to = 'ROLE' AND deleted_on IS NULL),
x AS (
  SELECT grantee_name AS role, privilege, name AS object_name, table_catalog, table_schema FROM g WHERE scope = 'ONE'
  UNION
  SELECT g.grantee_name, g.privilege, o.name, o.table_catalog, o.table_schema FROM g JOIN objects o
    ON g.granted_on = o.granted_on AND g.table_catalog = o.table_catalog AND g.table_schema = o.table_schema
  WHERE (g.scope = 'ALL' AND o.created_at <= g.created_on) OR (g.scope = 'FUTURE' AND o.created_at > g.created_on)),
rights AS (
  SELECT h.principal_kind, h.principal, unnest(CASE WHEN x.privilege = 'OWNERSHIP' THEN ['OWNERSHIP','SELECT','INSERT','UPDATE','DELETE']
                                                   WHEN x.privilege = 'ALL PRIVILEGES' THEN ['SELECT','INSERT','UPDATE','DELETE']
                                                   ELSE [x.privilege] END) AS privilege,
         x.object_name, x.table_catalog, x.table_schema
  FROM held h JOIN x ON h.role = x.role),
usage AS (SELECT DISTINCT h.principal_kind, h.principal, u.granted_on, u.name FROM held h JOIN grants u ON u.grantee_name = h.role
          WHERE u.granted_on IN ('DATABASE', 'SCHEMA') AND u.privilege IN ('USAGE', 'OWNERSHIP')
            AND u.granted_to = 'ROLE' AND u.deleted_on IS NULL)
SELECT DISTINCT r.principal_kind, r.principal, r.privilege, r.object_name FROM rights r
WHERE EXISTS (SELECT 1 FROM usage u WHERE u.principal_kind = r.principal_kind AND u.principal = r.principal
                AND u.granted_on = 'DATABASE' AND u.name = r.table_catalog)
  AND EXISTS (SELECT 1 FROM usage u WHERE u.principal_kind = r.principal_kind AND u.principal = r.principal
                AND u.granted_on = 'SCHEMA' AND u.name = r.table_catalog || '.' || r.table_schema)
"""

TASK_DEPENDENTS_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT p_partkey // 2 AS pred, p_partkey AS task FROM part WHERE p_partkey > 0),
walk(root, task, depth) AS (
  SELECT 1::BIGINT, 1::BIGINT, 0
  UNION
  SELECT w.root, e.task, w.depth + 1 FROM walk w JOIN edges e ON e.pred = w.task)
SELECT root, task, MIN(depth)::INTEGER AS depth FROM walk GROUP BY 1, 2
"""

INEFFECTIVE_GRANTS_SQL = EFFECTIVE_PRIVILEGES_SQL.split("SELECT DISTINCT r.principal_kind")[0] + """
, flags AS (
  SELECT r.principal_kind, r.principal, r.privilege, r.object_name,
         EXISTS (SELECT 1 FROM usage u WHERE u.principal_kind = r.principal_kind AND u.principal = r.principal
                   AND u.granted_on = 'DATABASE' AND u.name = r.table_catalog) AS has_db,
         EXISTS (SELECT 1 FROM usage u WHERE u.principal_kind = r.principal_kind AND u.principal = r.principal
                   AND u.granted_on = 'SCHEMA' AND u.name = r.table_catalog || '.' || r.table_schema) AS has_schema
  FROM rights r)
SELECT principal_kind, principal, privilege, object_name,
       bool_or(NOT has_db) AS missing_database_usage, bool_or(NOT has_schema) AS missing_schema_usage
FROM flags
GROUP BY 1, 2, 3, 4
HAVING NOT bool_or(has_db AND has_schema)
"""

GRANT_DRIFT_REPORT_SQL = """
WITH per_grant AS (
  SELECT privilege, granted_on, name, scope, granted_to, grantee_name,
    COALESCE(bool_or(created_on <= TIMESTAMP '2022-01-01' AND (deleted_on IS NULL OR deleted_on > TIMESTAMP '2022-01-01')),
             false) AS before_,
    COALESCE(bool_or(created_on <= TIMESTAMP '2023-01-01' AND (deleted_on IS NULL OR deleted_on > TIMESTAMP '2023-01-01')),
             false) AS after_,
    COUNT(*) FILTER (WHERE created_on > TIMESTAMP '2022-01-01' AND created_on <= TIMESTAMP '2023-01-01') AS created_,
    COUNT(*) FILTER (WHERE deleted_on > TIMESTAMP '2022-01-01' AND deleted_on <= TIMESTAMP '2023-01-01') AS revoked_,
    MIN(LEAST(CASE WHEN created_on > TIMESTAMP '2022-01-01' AND created_on <= TIMESTAMP '2023-01-01' THEN created_on END,
              CASE WHEN deleted_on > TIMESTAMP '2022-01-01' AND deleted_on <= TIMESTAMP '2023-01-01' THEN deleted_on END))
      AS first_event,
    MAX(GREATEST(CASE WHEN created_on > TIMESTAMP '2022-01-01' AND created_on <= TIMESTAMP '2023-01-01' THEN created_on END,
                 CASE WHEN deleted_on > TIMESTAMP '2022-01-01' AND deleted_on <= TIMESTAMP '2023-01-01' THEN deleted_on END))
      AS last_event
  FROM grants GROUP BY 1, 2, 3, 4, 5, 6)
SELECT privilege, granted_on, name, scope, granted_to, grantee_name,
  CASE WHEN NOT before_ AND after_ THEN 'GRANTED'
       WHEN before_ AND NOT after_ THEN 'REVOKED'
       WHEN before_ AND after_ AND revoked_ > 0 THEN 'REGRANTED'
       WHEN NOT before_ AND NOT after_ AND created_ > 0 THEN 'GRANTED_AND_REVOKED' END AS change,
  first_event, last_event
FROM per_grant WHERE change IS NOT NULL
"""

SALES_REGION_NEAR_MISSES_SQL = f"""
WITH e AS (SELECT * FROM {_ENTITLEMENTS_SQL}),
per_region AS (SELECT sales_region, COUNT(*) AS sales_rows FROM regional_sales WHERE sales_region IS NOT NULL GROUP BY 1)
SELECT p.sales_region, upper(trim(p.sales_region)) AS normalized_region, p.sales_rows,
       COUNT(DISTINCT upper(e.access_role)) AS roles_after_cleanup
FROM per_region p JOIN e ON upper(trim(e.access_ref)) = upper(trim(p.sales_region))
WHERE p.sales_region NOT IN (SELECT access_ref FROM e)
GROUP BY 1, 2, 3
"""
