"""Reachability over an edge table: multi-source breadth-first search on Spark.

Each step joins the current frontier to the edges, keeps only nodes not yet
reached from the same origin (an anti join against the earlier levels) and
writes the new level as one partition of a level table, which cuts the
lineage; the anti join and the result read that table as a single scan. The
number of steps is the longest shortest path, not the number of nodes, and
cycles end because a node is reached at most once per origin. Recursive CTEs are avoided: they cap depth
and row counts and accept only UNION ALL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lakeops.session import new_work_dir


def reachable(
    edges: DataFrame,
    seeds: DataFrame,
    origin: Sequence[str],
    include_seed: bool = True,
    max_depth: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """All (origin..., node, depth) with depth = length of the shortest path from the seed.

    ``edges`` has columns ``src`` and ``dst`` (a step goes src -> dst);
    ``seeds`` has the ``origin`` columns and ``node``. With ``include_seed``
    the seed itself is returned at depth 0 and is never revisited; without it
    a seed appears only if a cycle leads back to it. Each level is written as
    a ``depth=<n>`` partition of one Parquet table under ``work_dir``
    (default: a fresh folder under the checkpoint directory), which cuts the
    lineage with one computation; later levels and the result read all
    levels as a single scan.
    """
    spark = seeds.sparkSession
    origin = list(origin)
    work_dir = work_dir or new_work_dir(spark, "reachable")
    levels_dir = f"{work_dir}/levels"
    pair = seeds.select(*origin, "node").schema
    level_schema = StructType(pair.fields + [StructField("depth", IntegerType())])

    def settle(df: DataFrame, path: str) -> tuple[DataFrame, int]:
        """Write a table (cutting lineage) and count its rows in the same job; read it back with its schema."""
        seen = Observation(path.rsplit("/", 1)[-1])
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return spark.read.schema(df.schema).parquet(path), int(seen.get["rows"])

    def reached() -> DataFrame:
        """Every level written so far, as one scan (the levels are ``depth=`` partitions of one folder)."""
        return spark.read.schema(level_schema).option("basePath", levels_dir).parquet(levels_dir)

    # The de-duplicated edge table is built once and read by every level.
    steps, _ = settle(
        edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct(),
        f"{work_dir}/edges",
    )

    frontier = seeds.select(*origin, "node").distinct()
    written = 0
    if include_seed:
        frontier, _ = settle(frontier, f"{levels_dir}/depth=0")
        written += 1
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        step = (
            frontier.join(steps, frontier["node"] == steps["src"])
            .select(*origin, F.col("dst").alias("node"))
            .distinct()
        )
        if written:
            step = step.join(reached().select(*origin, "node"), [*origin, "node"], "left_anti")
        step, found = settle(step, f"{levels_dir}/depth={depth}")
        if found == 0:
            break
        written += 1
        frontier = step
    if not written:
        return spark.createDataFrame([], level_schema)
    return reached()
