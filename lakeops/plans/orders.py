"""Meal-delivery dashboard: the order star view and the tiles and charts over it.

The fact (``delivery_orders``) joins two dimensions on hash keys. Both
dimensions have unique keys, so every fact row matches at most one row of
each; that lets the reports aggregate the fact *before* the joins (partial
aggregation runs map-side), which shrinks the join inputs from fact size to
the number of (employee, merchant, group) combinations and keeps a hot
merchant key from skewing a join. The joins themselves are left to Catalyst
and adaptive execution, which broadcasts a dimension only when its measured
size is under the broadcast threshold and otherwise shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions.text import money_text, percent_text
from lakeops.sources.tables import read_table

DEFAULT_START = dt.date(2022, 2, 1)
DEFAULT_END = dt.date(2022, 11, 30)

SPEND_COLUMNS = ["m_order_total", "m_company_paid", "m_service_fee", "m_employee_paid", "m_tip"]

STAR_COLUMNS = [
    "k_order_dlhk",
    "k_employee_dlhk",
    "a_employee_name",
    "a_merchant_name",
    "a_delivery_date",
    "a_pickup_delivery",
    "m_subtotal",
    "m_tip",
    "m_service_fee",
    "m_order_total",
    "m_company_paid",
    "m_employee_paid",
    "m_amount_above_budget",
    "is_above_budget",
    "a_weather_condition_summary",
]


def star_view(orders: DataFrame, employees: DataFrame, merchants: DataFrame) -> DataFrame:
    """Fact joined to both dimensions; facts with a null or unknown key drop out."""
    emp = employees.select("k_employee_dlhk", "a_employee_name")
    mer = merchants.select("k_merchant_dlhk", "a_merchant_name")
    return orders.join(emp, "k_employee_dlhk").join(mer, "k_merchant_dlhk").select(*STAR_COLUMNS)


def in_date_range(orders: DataFrame, start, end) -> DataFrame:
    """Inclusive range on the delivery date; pushed into the Parquet scan."""
    return orders.where(F.col("a_delivery_date").between(F.lit(start), F.lit(end)))


def _matched(orders: DataFrame, employees: DataFrame, merchants: DataFrame) -> DataFrame:
    """Keep orders whose keys exist in both dimensions; while these fit a broadcast, the fact isn't shuffled."""
    return orders.join(employees.select("k_employee_dlhk"), "k_employee_dlhk", "left_semi").join(
        merchants.select("k_merchant_dlhk"), "k_merchant_dlhk", "left_semi"
    )


def monthly_spend_long(orders: DataFrame, employees: DataFrame, merchants: DataFrame, start, end) -> DataFrame:
    """Five spend sums per 'yyyy-MM' delivery month, as (month, category, value) rows."""
    facts = in_date_range(orders, start, end).withColumn(
        "month_year", F.date_format("a_delivery_date", "yyyy-MM")
    )
    monthly = _matched(facts, employees, merchants).groupBy("month_year").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c.upper()) for c in SPEND_COLUMNS]
    )
    return monthly.unpivot(
        "month_year", [c.upper() for c in SPEND_COLUMNS], "spend_category", "value"
    ).select("month_year", "spend_category", F.col("value").cast("decimal(28,2)").alias("value"))


def order_kpi_row(orders: DataFrame, employees: DataFrame, merchants: DataFrame, start, end) -> DataFrame:
    """One row of dashboard measures for the range (ratios null on a zero divisor)."""
    above = F.coalesce(F.col("is_above_budget"), F.lit(False))
    facts = _matched(in_date_range(orders, start, end), employees, merchants)
    t = facts.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(above).alias("n_above"),
        F.sum(F.when(above, F.col("m_employee_paid"))).alias("emp_above_sum"),
        F.count(F.when(above, F.col("m_employee_paid"))).alias("emp_above_n"),
        F.coalesce(F.sum("m_employee_paid"), F.lit(0)).alias("emp_sum"),
        F.coalesce(F.sum("m_order_total"), F.lit(0)).alias("total_sum"),
    )
    return t.select(
        F.col("n").alias("order_count"),
        F.try_divide(F.col("n_above").cast("double") * F.lit(100.0), F.col("n").cast("double")).alias(
            "pct_above_budget"
        ),
        F.try_divide(F.col("emp_above_sum").cast("double"), F.col("emp_above_n").cast("double")).alias(
            "avg_employee_paid_above_budget"
        ),
        F.when(
            F.col("total_sum") != 0,
            F.col("emp_sum").cast("double") * F.lit(100.0) / F.col("total_sum").cast("double"),
        ).alias("pct_paid_by_employees"),
        F.col("total_sum").cast("decimal(28,2)").alias("total_spend"),
    )


def kpi_tiles(kpis: DataFrame) -> DataFrame:
    """The five tiles of one KPI row as display text, one row per tile."""

    def tile(no: int, label: str, text):
        return F.struct(F.lit(no).alias("tile_no"), F.lit(label).alias("label"), text.alias("value_text"))

    return kpis.select(
        F.inline(
            F.array(
                tile(1, "Order Count", F.col("order_count").cast("string")),
                tile(2, "Percentage of Orders Above Budget", percent_text(F.col("pct_above_budget"))),
                tile(3, "Average Order Amount Over Budget", money_text(F.col("avg_employee_paid_above_budget"))),
                tile(4, "Percentage Paid by Employees", percent_text(F.col("pct_paid_by_employees"))),
                tile(5, "Amount of All Orders", money_text(F.col("total_spend"))),
            )
        )
    )


def condition_counts(orders: DataFrame, employees: DataFrame, merchants: DataFrame, start, end) -> DataFrame:
    """Orders per non-null weather condition."""
    facts = in_date_range(orders, start, end).where(F.col("a_weather_condition_summary").isNotNull())
    matched = _matched(facts, employees, merchants)
    return matched.groupBy("a_weather_condition_summary").agg(F.count(F.lit(1)).alias("order_count"))


def merchant_ranking(orders: DataFrame, employees: DataFrame, merchants: DataFrame, start, end, k: int) -> DataFrame:
    """The k merchant names with the largest spend, ties by name; rank 1..k."""
    facts = in_date_range(orders, start, end).join(employees.select("k_employee_dlhk"), "k_employee_dlhk", "left_semi")
    by_name = (
        facts.join(merchants.select("k_merchant_dlhk", "a_merchant_name"), "k_merchant_dlhk")
        .where(F.col("a_merchant_name").isNotNull())
        .groupBy("a_merchant_name")
        .agg(F.coalesce(F.sum("m_order_total"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"))
    )
    # orderBy + limit plans as a distributed top-k; the window then sees only k rows.
    top = by_name.orderBy(F.desc("total_amount"), F.asc("a_merchant_name")).limit(k)
    rank_order = Window.orderBy(F.desc("total_amount"), F.asc("a_merchant_name"))
    return top.select(
        F.row_number().over(rank_order).cast("bigint").alias("rank"), "a_merchant_name", "total_amount"
    )


def name_variants(merchants: DataFrame, orders: DataFrame) -> DataFrame:
    """Merchant names that differ only in case or surrounding spaces, with the order spend under each spelling.

    Merchants are ranked by exact name, so a chain spelled two ways ranks as
    two merchants; this shows which names split and what each spelling
    carries. Orders are summed per merchant key before the join (map-side),
    so a merchant with a large share of the orders meets its dimension row as
    one row, and the window runs per name over its few distinct spellings.
    """
    spend = orders.groupBy("k_merchant_dlhk").agg(
        F.count(F.lit(1)).alias("order_rows"), F.sum("m_order_total").alias("order_total")
    )
    named = merchants.select(
        "k_merchant_dlhk", F.lower(F.trim(F.col("a_merchant_name"))).alias("merchant_name_key"), "a_merchant_name"
    )
    per_spelling = (
        named.join(spend, "k_merchant_dlhk", "left")
        .groupBy("merchant_name_key", "a_merchant_name")
        .agg(
            F.count(F.lit(1)).alias("merchant_keys"),
            F.coalesce(F.sum("order_rows"), F.lit(0)).alias("order_rows"),
            F.coalesce(F.sum("order_total"), F.lit(0)).alias("order_total"),
        )
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("merchant_name_key"))
    return per_spelling.withColumn("spellings", spellings).where(F.col("spellings") > 1)


def _inputs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "delivery_orders"),
        read_table(spark, root, "employees"),
        read_table(spark, root, "merchants"),
    )


def order_star_view(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's base data: every matched order with its names."""
    return star_view(*_inputs(spark, root))


def monthly_spend(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Spend-over-time chart data: five measures per delivery month, long form."""
    return monthly_spend_long(*_inputs(spark, root), start, end)


def year_before(end) -> F.Column:
    """The same day one year earlier (29 February maps to 28 February)."""
    return F.add_months(F.lit(end).cast("date"), -12)


def monthly_spend_trailing_year(spark: SparkSession, root: str, end=dt.date(2022, 12, 31)) -> DataFrame:
    """The dashboard's default view: monthly spend from one year before ``end`` up to ``end``."""
    return monthly_spend_long(*_inputs(spark, root), year_before(end), end)


def order_kpis(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Dashboard measures for a delivery-date range, one row."""
    return order_kpi_row(*_inputs(spark, root), start, end)


def order_kpi_tiles(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The five dashboard tiles rendered as text."""
    return kpi_tiles(order_kpis(spark, root, start, end))


def orders_by_condition(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Order counts per weather condition for the range."""
    return condition_counts(*_inputs(spark, root), start, end)


def top_merchants(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END, k: int = 10) -> DataFrame:
    """Merchant names with the highest spend in the range."""
    return merchant_ranking(*_inputs(spark, root), start, end, k)


def merchant_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard QA: merchant names split across spellings, with the order rows and spend of each spelling."""
    orders, _, merchants = _inputs(spark, root)
    return name_variants(merchants, orders)


_STAR_SQL = """
  SELECT o.*, e.a_employee_name, m.a_merchant_name
  FROM delivery_orders o
  JOIN employees e ON o.k_employee_dlhk = e.k_employee_dlhk
  JOIN merchants m ON o.k_merchant_dlhk = m.k_merchant_dlhk
  WHERE o.a_delivery_date BETWEEN DATE '2022-02-01' AND DATE '2022-11-30'
"""

ORDER_STAR_VIEW_SQL = """
SELECT o.k_order_dlhk, o.k_employee_dlhk, e.a_employee_name, m.a_merchant_name, o.a_delivery_date,
       o.a_pickup_delivery, o.m_subtotal, o.m_tip, o.m_service_fee, o.m_order_total, o.m_company_paid,
       o.m_employee_paid, o.m_amount_above_budget, o.is_above_budget, o.a_weather_condition_summary
FROM delivery_orders o
JOIN employees e ON o.k_employee_dlhk = e.k_employee_dlhk
JOIN merchants m ON o.k_merchant_dlhk = m.k_merchant_dlhk
"""

MONTHLY_SPEND_SQL = f"""
WITH s AS ({_STAR_SQL}),
m AS (
  SELECT strftime(a_delivery_date, '%Y-%m') AS month_year,
         CAST(COALESCE(SUM(m_order_total), 0) AS DECIMAL(28,2)) AS M_ORDER_TOTAL,
         CAST(COALESCE(SUM(m_company_paid), 0) AS DECIMAL(28,2)) AS M_COMPANY_PAID,
         CAST(COALESCE(SUM(m_service_fee), 0) AS DECIMAL(28,2)) AS M_SERVICE_FEE,
         CAST(COALESCE(SUM(m_employee_paid), 0) AS DECIMAL(28,2)) AS M_EMPLOYEE_PAID,
         CAST(COALESCE(SUM(m_tip), 0) AS DECIMAL(28,2)) AS M_TIP
  FROM s GROUP BY 1)
SELECT month_year, spend_category, CAST(value AS DECIMAL(28,2)) AS value
FROM m UNPIVOT (value FOR spend_category IN (M_ORDER_TOTAL, M_COMPANY_PAID, M_SERVICE_FEE, M_EMPLOYEE_PAID, M_TIP))
"""

MONTHLY_SPEND_TRAILING_YEAR_SQL = MONTHLY_SPEND_SQL.replace(
    "BETWEEN DATE '2022-02-01' AND DATE '2022-11-30'", "BETWEEN DATE '2021-12-31' AND DATE '2022-12-31'"
)

ORDER_KPIS_SQL = f"""
WITH s AS ({_STAR_SQL})
SELECT COUNT(*) AS order_count,
       CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE is_above_budget) AS DOUBLE) * 100.0 / CAST(COUNT(*) AS DOUBLE) END
         AS pct_above_budget,
       CAST(SUM(m_employee_paid) FILTER (WHERE is_above_budget) AS DOUBLE)
         / CAST(NULLIF(COUNT(m_employee_paid) FILTER (WHERE is_above_budget), 0) AS DOUBLE)
         AS avg_employee_paid_above_budget,
       CASE WHEN COALESCE(SUM(m_order_total), 0) <> 0
            THEN CAST(SUM(m_employee_paid) AS DOUBLE) * 100.0 / CAST(SUM(m_order_total) AS DOUBLE) END
         AS pct_paid_by_employees,
       CAST(COALESCE(SUM(m_order_total), 0) AS DECIMAL(28,2)) AS total_spend
FROM s
"""

ORDERS_BY_CONDITION_SQL = f"""
WITH s AS ({_STAR_SQL})
SELECT a_weather_condition_summary, COUNT(*) AS order_count
FROM s WHERE a_weather_condition_summary IS NOT NULL GROUP BY 1
"""

TOP_MERCHANTS_SQL = f"""
WITH s AS ({_STAR_SQL}),
g AS (SELECT a_merchant_name, CAST(COALESCE(SUM(m_order_total), 0) AS DECIMAL(28,2)) AS total_amount
      FROM s WHERE a_merchant_name IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_amount DESC, a_merchant_name ASC) AS BIGINT) AS rank,
       a_merchant_name, total_amount
FROM g ORDER BY total_amount DESC, a_merchant_name ASC LIMIT 10
"""

MERCHANT_NAME_VARIANTS_SQL = """
WITH spend AS (
  SELECT k_merchant_dlhk, COUNT(*) AS order_rows, SUM(m_order_total) AS order_total FROM delivery_orders GROUP BY 1),
per_spelling AS (
  SELECT lower(trim(m.a_merchant_name)) AS merchant_name_key, m.a_merchant_name, COUNT(*) AS merchant_keys,
         COALESCE(SUM(s.order_rows), 0)::BIGINT AS order_rows, COALESCE(SUM(s.order_total), 0) AS order_total
  FROM merchants m LEFT JOIN spend s ON m.k_merchant_dlhk = s.k_merchant_dlhk GROUP BY 1, 2)
SELECT * FROM (SELECT *, COUNT(*) OVER (PARTITION BY merchant_name_key) AS spellings FROM per_spelling)
WHERE spellings > 1
"""
