"""lakeops: warehouse operations on Spark DataFrames.

Time-series and star-schema reports, reconciliation, JSON documents, bulk
load/unload and backup, change capture with incremental upserts, alerting over
query logs and row-level access analysis. Every job is a plain function that
takes DataFrames (or a SparkSession and a folder of Parquet tables) and
returns a DataFrame; Catalyst plans and runs the work.
"""

__version__ = "0.1.0"
