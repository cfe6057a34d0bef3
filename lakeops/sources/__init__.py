"""Reading and writing tables: Parquet tables, staged CSV files, backups."""
