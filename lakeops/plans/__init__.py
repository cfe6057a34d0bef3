"""Jobs over a folder of Parquet tables: each takes (spark, root, ...) and
returns the result DataFrame. Reference SQL for DuckDB sits beside the jobs
whose result SQL can state."""
