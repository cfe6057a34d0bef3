"""What warehouses cost: credits burned per hour, from run times, resume and suspend events and the rate of the size."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions.time import from_microseconds, microseconds
from lakeops.sources.tables import read_table

HOUR = 3_600_000_000  # in microseconds


def _hour_of(at: Column) -> Column:
    return F.floor(at / F.lit(HOUR)).cast("bigint")


def usage_points(log: DataFrame, warehouse_events: DataFrame, rates: DataFrame, first: int, last: int) -> DataFrame:
    """Every change in a warehouse before the hour ``last``, by hour; run times are cut at the hours they span, from ``first`` on."""
    start = microseconds("start_time")
    queries = log.where(F.col("warehouse_name").isNotNull()).select("warehouse_name", "warehouse_size", start.alias("start"), (start + F.col("total_elapsed_time") * 1000).alias("end"))
    running = queries.where((F.col("end") > F.col("start")) & (F.col("end") > first * HOUR) & (F.col("start") < last * HOUR))
    hours = F.sequence(F.greatest(_hour_of(F.col("start")), F.lit(first)), F.least(_hour_of(F.col("end") - 1), F.lit(last - 1)))
    spans = running.select("warehouse_name", "start", "end", F.explode(hours).alias("hour"))
    edges = F.array(
        F.struct(F.greatest("start", F.col("hour") * HOUR).alias("at"), F.lit(1).cast("bigint").alias("queries")),
        F.struct(F.least("end", (F.col("hour") + 1) * HOUR).alias("at"), F.lit(-1).cast("bigint").alias("queries")),
    )
    runs = spans.select("warehouse_name", "hour", F.explode(edges).alias("edge")).select("warehouse_name", "hour", "edge.*")

    before = F.col("at") < last * HOUR
    switched = F.col("event_name").isin("RESUME_WAREHOUSE", "SUSPEND_WAREHOUSE") & (F.col("event_state") == "COMPLETED") & F.col("warehouse_name").isNotNull()
    off = F.struct(F.lit(True).alias("new"), (F.col("event_name") == "SUSPEND_WAREHOUSE").alias("off"))
    switches = warehouse_events.where(switched).select("warehouse_name", microseconds("timestamp").alias("at"), off.alias("power")).where(before)
    known = rates.groupBy("warehouse_size").agg(F.max("credits_per_hour").alias("credits"))
    sizes = queries.join(known, "warehouse_size").select("warehouse_name", F.col("start").alias("at"), F.struct(F.lit(True).alias("new"), "credits").alias("rate")).where(before)
    changes = [rows.withColumn("hour", _hour_of(F.col("at"))) for rows in (switches, sizes)]
    points = runs.unionByName(changes[0], allowMissingColumns=True).unionByName(changes[1], allowMissingColumns=True)
    # what happens at one moment is one point: a suspend wins over a resume, the dearest size over others
    return points.groupBy("warehouse_name", "hour", "at").agg(F.sum("queries").alias("queries"), F.max("power").alias("power"), F.max("rate").alias("rate"))


def carried_over(points: DataFrame, first: int, last: int) -> DataFrame:
    """A point at the start of every hour from ``first`` on, with what the hours before it left behind.

    A warehouse has at most one row an hour here, so the window over all its hours stays small.
    """
    left = lambda column: F.max_by(column, F.when(F.col(column).isNotNull(), F.col("at"))).alias(column)
    ends = points.groupBy("warehouse_name", "hour").agg(left("power"), left("rate"))
    grid = points.select("warehouse_name").distinct().select("warehouse_name", F.explode(F.sequence(F.lit(first).cast("bigint"), F.lit(last - 1).cast("bigint"))).alias("hour"))
    earlier = Window.partitionBy("warehouse_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    filled = grid.join(ends, ["warehouse_name", "hour"], "full").select(
        "warehouse_name", "hour", F.last("power", ignorenulls=True).over(earlier).alias("power"), F.last("rate", ignorenulls=True).over(earlier).alias("rate")
    )
    old = lambda column, value: F.when(F.col(column).isNotNull(), F.struct(F.lit(False).alias("new"), F.col(f"{column}.{value}").alias(value))).alias(column)
    return filled.where(F.col("hour") >= first).select("warehouse_name", "hour", (F.col("hour") * HOUR).alias("at"), old("power", "off"), old("rate", "credits"))


def credit_usage(log: DataFrame, warehouse_events: DataFrame, rates: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Seconds on and credits burned per warehouse and clock hour of [since, until), for hours with any.

    A warehouse is on while a query runs or after its latest resume or suspend was a resume. It costs the rate of the
    size it had in the latest query started by then, nothing while that isn't known. Each hour of a warehouse is worked
    out by itself from the state in which the hour before left it, so a busy warehouse is spread over many tasks.
    """
    first, last = (int((moment - dt.datetime(1970, 1, 1)).total_seconds()) // 3600 for moment in (since, until))
    points = usage_points(log, warehouse_events, rates, first, last)
    inside = points.where(F.col("hour") >= first).unionByName(carried_over(points, first, last), allowMissingColumns=True)
    # a change at the very start of an hour is new, and so wins over what was carried into it
    inside = inside.groupBy("warehouse_name", "hour", "at").agg(F.sum("queries").alias("queries"), F.max("power").alias("power"), F.max("rate").alias("rate"))
    order = Window.partitionBy("warehouse_name", "hour").orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    on = (F.coalesce(F.sum("queries").over(so_far), F.lit(0)) > 0) | ~F.coalesce(F.last("power.off", ignorenulls=True).over(so_far), F.lit(True))
    lasting = F.lead("at").over(order)
    spans = inside.select(
        "warehouse_name", "hour", (F.coalesce(lasting, (F.col("hour") + 1) * HOUR) - F.col("at")).alias("us"), on.alias("on"),
        F.coalesce(F.last("rate.credits", ignorenulls=True).over(so_far), F.lit(0.0)).alias("credits"),
    )
    used = spans.where("on AND us > 0").groupBy("warehouse_name", "hour").agg(F.sum("us").alias("us"), F.sum(F.col("us") * F.col("credits")).alias("cost"))
    return used.select("warehouse_name", from_microseconds(F.col("hour") * HOUR).alias("hour_start"), (F.col("us") / 1e6).alias("running_seconds"), (F.col("cost") / HOUR).alias("credits"))


def warehouse_credit_usage(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2023, 7, 1), until: dt.datetime = dt.datetime(2023, 8, 1)) -> DataFrame:
    """Credits per warehouse and hour over a period of whole hours."""
    log, warehouse_events, rates = (read_table(spark, root, name) for name in ("query_log", "warehouse_events", "warehouse_credit_rates"))
    return credit_usage(log, warehouse_events, rates, since, until)
