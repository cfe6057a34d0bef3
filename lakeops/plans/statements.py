"""Which statements cost the most: queries that differ only in their literals, counted as one pattern."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.operators.querylog import latest_state
from lakeops.session import new_work_dir
from lakeops.sources.tables import read_table


def statement_pattern(text: str) -> Column:
    """A statement with each quoted text and each number as ``?`` and single spaces.

    Quotes pair up from the left; adjoining pairs, like a quote doubled inside a text, are one literal, and a last odd
    quote stays. The part before that quote holds whole pairs only, so each pair can first become a single quote, and
    each run of those a ``?``: both patterns repeat plain characters, which keeps very long literals cheap.
    """
    whole = F.col(text)
    odd = F.length(F.regexp_replace(whole, "[^']", "")) % 2 == 1
    rest = F.when(odd, F.concat(F.lit("'"), F.substring_index(whole, "'", -1))).otherwise("")
    paired = F.left(whole, F.length(whole) - F.length(rest))
    literals = F.regexp_replace(F.regexp_replace(paired, "'[^']*+'", "'"), "'+", "?")
    numbers = F.regexp_replace(F.concat(literals, rest), "[0-9]+", "?")
    return F.trim(F.regexp_replace(numbers, "[ \t\r\n]+", " "))


def pattern_cost(log: DataFrame) -> DataFrame:
    """Runs, failures, elapsed time and its share of all time for each pattern; each query counts once, by its current state.

    The patterns are written to a table, so that the total and the shares don't each go through the whole log.
    """
    failed = F.col("execution_status").startswith("FAILED")
    states = latest_state(log, ["query_text", "execution_status", "total_elapsed_time"])
    patterns = states.groupBy(statement_pattern("query_text").alias("pattern")).agg(
        F.count("*").alias("runs"), F.count_if(failed).alias("failed_runs"), F.sum("total_elapsed_time").alias("total_elapsed_ms")
    )
    path = f"{new_work_dir(log.sparkSession, 'pattern-cost')}/patterns"
    patterns.write.parquet(path)
    patterns = log.sparkSession.read.schema(patterns.schema).parquet(path)
    total = F.lit(patterns.agg(F.sum("total_elapsed_ms")).first()[0]).cast("long")
    return patterns.withColumn("elapsed_share", F.col("total_elapsed_ms") / F.nullif(total, F.lit(0)))


def statement_pattern_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost of every statement pattern in the query log."""
    return pattern_cost(read_table(spark, root, "query_log"))


STATEMENT_PATTERN_COST_SQL = r"""
WITH states AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY query_id ORDER BY (end_time IS NOT NULL) DESC, total_elapsed_time DESC NULLS LAST,
      execution_status DESC NULLS LAST, end_time DESC NULLS LAST, query_text DESC NULLS LAST, start_time DESC NULLS LAST) AS nth
  FROM query_log WHERE query_id IS NOT NULL),
patterns AS (
  SELECT trim(regexp_replace(regexp_replace(regexp_replace(query_text, '(''[^'']*'')+', '?', 'g'), '[0-9]+', '?', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS pattern,
         COUNT(*) AS runs, COUNT(*) FILTER (starts_with(execution_status, 'FAILED')) AS failed_runs, SUM(total_elapsed_time)::BIGINT AS total_elapsed_ms
  FROM states WHERE nth = 1 GROUP BY 1)
SELECT *, total_elapsed_ms / NULLIF(SUM(total_elapsed_ms) OVER (), 0)::DOUBLE AS elapsed_share FROM patterns
"""
