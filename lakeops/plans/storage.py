"""Load, unload, copy and back up tables; first looks at a table.

Folders that a job writes (stages, restored tables, backups) are created
under a fresh folder beneath the session's checkpoint directory unless the
caller passes one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.session import new_work_dir
from lakeops.sources.files import (
    append_csv,
    backup_tables,
    create_table_as,
    declare_table,
    list_files,
    materialize,
    read_external,
    unload_csv,
)
from lakeops.sources.tables import OPERATIONAL_TABLES, read_table, table_path

EXTERNAL_QUERY_COLUMNS = {
    "query_id": "string",
    "warehouse_name": "string",
    "start_time": "timestamp_ntz",
    "total_elapsed_time": "bigint",
}


# --- operators -------------------------------------------------------------


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type, row count and non-null count.

    All counts come from a single aggregation pass over the table.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)]
    )
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(i + 1).alias("ordinal"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("_rows").alias("row_count"),
                        F.col(f"_nn{i}").alias("non_null_count"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        )
    )


def csv_round_trip(df: DataFrame, work: str) -> DataFrame:
    """Unload ``df`` as gzip CSV with a header, declare a table of its schema, load the files into it."""
    spark = df.sparkSession
    stage, target = f"{work}/stage", f"{work}/table"
    unload_csv(df, stage, header=True, compression="gzip")
    declare_table(spark, target, df.schema)
    append_csv(spark, target, stage, header=True)
    return spark.read.parquet(target)


# --- jobs ------------------------------------------------------------------


def column_profile(spark: SparkSession, root: str, table: str = "query_log") -> DataFrame:
    """First look at a table's columns."""
    return profile_columns(read_table(spark, root, table))


def table_preview(spark: SparkSession, root: str, table: str = "query_log", n: int = 10) -> DataFrame:
    """Any n rows of a table; of the query log, which is wide, only its key columns."""
    cols = ["query_id", "query_text", "execution_status", "start_time", "total_elapsed_time"]
    return read_table(spark, root, table).select(*(cols if table == "query_log" else "*")).limit(n)


def list_staged_files(spark: SparkSession, root: str, stage: str | None = None) -> DataFrame:
    """Unload the sales table as gzip CSV under a stage folder, then list the stage's files."""
    stage = stage or f"{new_work_dir(spark, 'stage')}/sales"
    unload_csv(read_table(spark, root, "regional_sales"), stage, header=True, compression="gzip")
    return list_files(spark, stage)


def query_log_external(spark: SparkSession, root: str) -> DataFrame:
    """The query-log files read in place as an external table of four typed columns."""
    return read_external(spark, table_path(root, "query_log"), EXTERNAL_QUERY_COLUMNS)


def materialize_external(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Copy the external query-log table to a Parquet table at a new path and read it back."""
    dest = dest or f"{new_work_dir(spark, 'lake')}/query_log"
    return materialize(query_log_external(spark, root), dest)


def case_series_copy(
    spark: SparkSession, root: str, target: str | None = None,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Create or replace a table copying the case series, with constant columns appended."""
    consts = dict(constants) if constants is not None else {"source_name": "case_series", "load_no": 1}
    target = target or f"{new_work_dir(spark, 'tables')}/case_series_copy"
    return create_table_as(read_table(spark, root, "case_series"), target, consts)


def backup_schema(
    spark: SparkSession, root: str, schema_name: str = "ops", tables: Sequence[str] = tuple(OPERATIONAL_TABLES),
    dest_root: str | None = None, as_of: dt.datetime = dt.datetime(2023, 8, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Monthly backup: copy every table of the schema to a dated folder, never over an existing one."""
    dest_root = dest_root or new_work_dir(spark, "backups")
    return backup_tables(spark, root, schema_name, list(tables), dest_root, as_of)


def backup_restore_csv(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Back the staging table up as gzip CSV with a header and restore it into a declared table."""
    return csv_round_trip(read_table(spark, root, "customer_staging"), work or new_work_dir(spark, "csv-backup"))


def json_document_unload(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Unload raw JSON documents as gzip CSV and restore them unchanged."""
    return csv_round_trip(read_table(spark, root, "json_documents"), work or new_work_dir(spark, "json-unload"))


COLUMN_PROFILE_SQL = """
SELECT column_name, ordinal, data_type, row_count, non_null_count FROM (
  SELECT 'query_id' AS column_name, 1 AS ordinal, 'string' AS data_type, COUNT(*) AS row_count, COUNT(query_id) AS non_null_count FROM query_log
  UNION ALL SELECT 'query_text', 2, 'string', COUNT(*), COUNT(query_text) FROM query_log
  UNION ALL SELECT 'database_name', 3, 'string', COUNT(*), COUNT(database_name) FROM query_log
  UNION ALL SELECT 'schema_name', 4, 'string', COUNT(*), COUNT(schema_name) FROM query_log
  UNION ALL SELECT 'query_type', 5, 'string', COUNT(*), COUNT(query_type) FROM query_log
  UNION ALL SELECT 'user_name', 6, 'string', COUNT(*), COUNT(user_name) FROM query_log
  UNION ALL SELECT 'role_name', 7, 'string', COUNT(*), COUNT(role_name) FROM query_log
  UNION ALL SELECT 'warehouse_name', 8, 'string', COUNT(*), COUNT(warehouse_name) FROM query_log
  UNION ALL SELECT 'warehouse_size', 9, 'string', COUNT(*), COUNT(warehouse_size) FROM query_log
  UNION ALL SELECT 'execution_status', 10, 'string', COUNT(*), COUNT(execution_status) FROM query_log
  UNION ALL SELECT 'error_code', 11, 'string', COUNT(*), COUNT(error_code) FROM query_log
  UNION ALL SELECT 'error_message', 12, 'string', COUNT(*), COUNT(error_message) FROM query_log
  UNION ALL SELECT 'start_time', 13, 'timestamp_ntz', COUNT(*), COUNT(start_time) FROM query_log
  UNION ALL SELECT 'end_time', 14, 'timestamp_ntz', COUNT(*), COUNT(end_time) FROM query_log
  UNION ALL SELECT 'total_elapsed_time', 15, 'bigint', COUNT(*), COUNT(total_elapsed_time) FROM query_log
  UNION ALL SELECT 'bytes_scanned', 16, 'bigint', COUNT(*), COUNT(bytes_scanned) FROM query_log
  UNION ALL SELECT 'rows_produced', 17, 'bigint', COUNT(*), COUNT(rows_produced) FROM query_log)
"""

QUERY_LOG_EXTERNAL_SQL = """
SELECT query_id, warehouse_name, start_time, total_elapsed_time FROM query_log
"""

MATERIALIZE_EXTERNAL_SQL = QUERY_LOG_EXTERNAL_SQL

CASE_SERIES_COPY_SQL = """
SELECT *, 'case_series' AS source_name, 1 AS load_no FROM case_series
"""

BACKUP_RESTORE_CSV_SQL = "SELECT * FROM customer_staging"

JSON_DOCUMENT_UNLOAD_SQL = "SELECT * FROM json_documents"
