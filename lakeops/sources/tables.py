"""Declared schemas of the operational tables and a reader for them.

Tables live as ``<root>/<name>.parquet``. Streams and CSV loads need a
declared schema (no inference), so the schemas are kept here as DDL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLE_DDL = {
    "query_log": (
        "query_id string, query_text string, database_name string, schema_name string, "
        "query_type string, user_name string, role_name string, warehouse_name string, "
        "warehouse_size string, execution_status string, error_code string, error_message string, "
        "start_time timestamp_ntz, end_time timestamp_ntz, total_elapsed_time bigint, "
        "bytes_scanned bigint, rows_produced bigint"
    ),
    "warehouse_events": (
        "timestamp timestamp_ntz, warehouse_id bigint, warehouse_name string, cluster_number bigint, "
        "event_name string, event_reason string, event_state string, user_name string, "
        "role_name string, query_id string"
    ),
    "case_series": (
        "country_region string, province_state string, county string, fips string, date date, "
        "case_type string, cases bigint, difference bigint, lat double, long double, "
        "iso3166_1 string, last_updated_date timestamp_ntz"
    ),
    "population_blocks": (
        "cbg string, total_population bigint, male_population bigint, female_population bigint"
    ),
    "weather_daily": (
        "country string, postal_code string, date_valid_std date, avg_temperature_air_2m_f double, "
        "min_temperature_air_2m_f double, max_temperature_air_2m_f double, tot_precipitation_in double"
    ),
    "delivery_orders": (
        "k_order_dlhk string, k_employee_dlhk string, k_merchant_dlhk string, a_delivery_date date, "
        "a_pickup_delivery string, a_weather_condition_summary string, m_subtotal decimal(18,2), "
        "m_tip decimal(18,2), m_service_fee decimal(18,2), m_order_total decimal(18,2), "
        "m_company_paid decimal(18,2), m_employee_paid decimal(18,2), "
        "m_amount_above_budget decimal(18,2), is_above_budget boolean"
    ),
    "employees": "k_employee_dlhk string, a_employee_name string, a_department string",
    "merchants": (
        "k_merchant_dlhk string, a_merchant_name string, a_merchant_category string, a_city string"
    ),
    "customer_staging": (
        "id bigint, customer_name string, customer_address string, customer_postal_code string, "
        "batch_id bigint, loaded_at timestamp_ntz"
    ),
    "json_documents": (
        "doc_id bigint, doc_kind string, source_file string, loaded_at timestamp_ntz, src string"
    ),
    "regional_sales": (
        "product_name string, sales_region string, sales_team string, price double, "
        "qty decimal(38,0), created_on timestamp_ntz"
    ),
    "grants": (
        "created_on timestamp_ntz, privilege string, granted_on string, name string, "
        "table_catalog string, table_schema string, scope string, granted_to string, "
        "grantee_name string, grant_option boolean, granted_by string, deleted_on timestamp_ntz"
    ),
    "warehouse_credit_rates": "warehouse_size string, credits_per_hour double",
    "task_runs": (
        "run_id bigint, task_name string, predecessor string, scheduled_time timestamp_ntz, "
        "completed_time timestamp_ntz, state string, error_code string, error_message string"
    ),
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
        "p_retailprice double"
    ),
}

OPERATIONAL_TABLES = [
    "query_log",
    "warehouse_events",
    "case_series",
    "population_blocks",
    "weather_daily",
    "delivery_orders",
    "employees",
    "merchants",
    "customer_staging",
    "json_documents",
    "regional_sales",
    "grants",
]


def table_schema(name: str) -> StructType:
    """The declared schema of a known table."""
    return StructType.fromDDL(TABLE_DDL[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; projections and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))
