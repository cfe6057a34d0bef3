"""Tables kept as numbered version folders: ``<root>/v=<n>``.

A rewrite goes to a new folder, so a plan never overwrites the path it is
reading, and writing version n again (a replayed batch) rewrites the same
output. Readers take the highest complete version.

A large table that changes a little at a time is kept in hash buckets, as
``<root>/v=<n>/bucket=<b>``: a version holds only the buckets that it changed,
and readers take each bucket from the highest version that has it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.session import list_subfolders, path_exists


def _numbers(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_subfolders(spark, root):
        if name.startswith("v=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    nums = [n for n in _numbers(spark, root) if below is None or n < below]
    return nums[-1] if nums else None


def read_version(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    n = latest_version(spark, root, below)
    return None if n is None else spark.read.parquet(f"{root}/v={n}")


def write_version(df: DataFrame, root: str, number: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/v={number}")


def next_version(spark: SparkSession, root: str) -> int:
    n = latest_version(spark, root)
    return 0 if n is None else n + 1


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a key. A table keeps the number of buckets that it began with."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_buckets(
    spark: SparkSession, root: str, below: int | None = None, wanted: Collection[int] | None = None
) -> DataFrame | None:
    """The newest rows of all buckets, or of the wanted ones only; None if there are none."""
    newest: dict[str, str] = {}
    for n in _numbers(spark, root):
        if below is None or n < below:
            newest |= {b: f"{root}/v={n}/{b}" for b in list_subfolders(spark, f"{root}/v={n}") if b.startswith("bucket=")}
    paths = [path for b, path in newest.items() if wanted is None or int(b[7:]) in wanted]
    return spark.read.parquet(*paths) if paths else None


def write_buckets(df: DataFrame, root: str, number: int, key: str, buckets: int) -> None:
    """Write whole buckets as a version; a bucket is one task's work, so choose as many as keep each of them small."""
    rows = df.withColumn("bucket", bucket_of(key, buckets)).repartition("bucket")
    rows.write.partitionBy("bucket").option("partitionOverwriteMode", "static").mode("overwrite").parquet(f"{root}/v={number}")
