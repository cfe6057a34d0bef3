"""Reports over scheduled task graphs: what a failed task held up, and when it recovered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions.time import from_microseconds, microseconds
from lakeops.operators.graph import reachable
from lakeops.sources.tables import read_table


def next_success(failures: DataFrame, successes: DataFrame) -> DataFrame:
    """Each failure (run_id, task_name, failed_at) with the start of the task's first success after it, as recovered_at.

    A day of a task is searched by itself. Where it has no later success, the first one of a later day counts, which is
    carried back over one row a day, so that a task with very many runs is spread over many tasks of the job.
    """
    failed = failures.select("task_name", "run_id", microseconds("failed_at").alias("at")).withColumn("day", from_microseconds(F.col("at")).cast("date"))
    good = successes.select("task_name", microseconds("scheduled_time").alias("good")).distinct().withColumn("day", from_microseconds(F.col("good")).cast("date"))
    days = good.groupBy("task_name", "day").agg(F.min("good").alias("first")).unionByName(failed.select("task_name", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("task_name", "day").agg(F.min("first").alias("first"))
    later = Window.partitionBy("task_name").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = days.select("task_name", "day", F.min("first").over(later).alias("later_day"))
    rest = Window.partitionBy("task_name", "day").orderBy("at").rangeBetween(1, Window.unboundedFollowing)
    same_day = failed.unionByName(good.select("task_name", "day", F.col("good").alias("at"), "good"), allowMissingColumns=True)
    same_day = same_day.withColumn("same_day", F.min("good").over(rest)).where("good IS NULL")
    found = same_day.join(days, ["task_name", "day"])
    return found.select("run_id", "task_name", from_microseconds(F.col("at")).alias("failed_at"), from_microseconds(F.coalesce("same_day", "later_day")).alias("recovered_at"))


def failure_impact(runs: DataFrame) -> DataFrame:
    """One row per run and failed task: failed_at, downstream_tasks, blocked_tasks (of these, without success), recovered_at.

    A task failed in a run if it has a failed row there and no successful one. The graph is that of all runs together;
    a task isn't behind itself, even in a cycle.
    """
    outcomes = runs.groupBy("run_id", "task_name").agg(
        F.bool_or(F.col("state") == "SUCCEEDED").alias("succeeded"), F.max(F.when(F.col("state") == "FAILED", F.col("scheduled_time"))).alias("failed_at")
    )
    failures = outcomes.where("NOT succeeded AND failed_at IS NOT NULL").select("run_id", "task_name", "failed_at")
    edges = runs.select(F.col("predecessor").alias("src"), F.col("task_name").alias("dst"))
    seeds = failures.select(F.col("task_name").alias("task"), F.col("task_name").alias("node")).distinct()
    behind = reachable(edges, seeds, ["task"]).where("task <> node").select("task", F.col("node").alias("follower"))
    sizes = behind.groupBy("task").agg(F.count("*").alias("downstream_tasks"))
    done = outcomes.where("succeeded").select("run_id", F.col("task_name").alias("follower"))
    finished = failures.join(behind, failures.task_name == behind.task).join(done, ["run_id", "follower"], "left_semi")
    finished = finished.groupBy("run_id", "task_name").agg(F.count("*").alias("finished"))
    recovered = next_success(failures, runs.where(F.col("state") == "SUCCEEDED"))
    counted = recovered.join(sizes, recovered.task_name == sizes.task, "left").join(finished, ["run_id", "task_name"], "left")
    downstream = F.coalesce("downstream_tasks", F.lit(0))
    return counted.select(
        "run_id", "task_name", "failed_at", downstream.cast("bigint").alias("downstream_tasks"),
        (downstream - F.coalesce("finished", F.lit(0))).cast("bigint").alias("blocked_tasks"), "recovered_at",
    )


def task_failure_impact(spark: SparkSession, root: str) -> DataFrame:
    """For every failed task of a run: how much of the graph behind it was left undone, and when it next succeeded."""
    return failure_impact(read_table(spark, root, "task_runs"))
