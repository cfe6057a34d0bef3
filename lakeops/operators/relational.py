"""Small relational compositions that have no single Spark built-in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exists_gate(rows: DataFrame, condition: DataFrame) -> DataFrame:
    """``rows`` if the uncorrelated query ``condition`` returns anything, else no rows.

    The condition is cut to one row before the semi join, so the gate costs
    one probe of the condition, never a pairing of the two inputs.
    """
    probe = condition.limit(1).select(F.lit(1).alias("_gate"))
    return rows.join(probe, F.lit(True), "left_semi")


def not_exists_gate(rows: DataFrame, condition: DataFrame) -> DataFrame:
    """``rows`` only if ``condition`` returns nothing."""
    probe = condition.limit(1).select(F.lit(1).alias("_gate"))
    return rows.join(probe, F.lit(True), "left_anti")


# Rows a side may have to be broadcast by ``join_bounded``; beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 100_000


def join_bounded(big: DataFrame, small: DataFrame, on, how: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only after counting it.

    A side built from parameters has no size statistics, so the planner would
    shuffle the big side for it. Here ``small`` is counted up to
    ``max_rows + 1`` rows (one short job that stops early); within the bound it
    is broadcast, beyond it the join is left to the planner (shuffle, or a
    broadcast chosen from measured sizes).
    """
    fits = small.limit(max_rows + 1).count() <= max_rows
    return big.join(F.broadcast(small) if fits else small, on, how)
