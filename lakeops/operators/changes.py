"""Change capture on a keyed dimension: latest row per key, merge, diff, update.

Tables here are rewritten whole, as a new version folder, never in place
(see ``versions``). The merge is a full outer join on the key with presence
flags, so an update to NULL is kept (``coalesce`` would lose it).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUSTOMER_KEY = "id"
CUSTOMER_VALUES = ["customer_name", "customer_address", "customer_postal_code"]


def latest_per_key(rows: DataFrame, key: str, order: str, values: Sequence[str]) -> DataFrame:
    """One row per non-null key: the row with the greatest ``order``, ties by the greatest values (nulls lowest).

    Keeps the winning ordering tuple in ``_version`` so later merges can
    compare against it; as a max over a struct this is an aggregate with
    map-side partial results, so repeated keys collapse before the shuffle.
    """
    best = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(F.col(order), *[F.col(v) for v in values])).alias("_version"))
    )
    return best.select(key, *[F.col(f"_version.{v}").alias(v) for v in values], "_version")


def merge_upsert(
    target: DataFrame, source: DataFrame, key: str, values: Sequence[str], inserted_at: Column,
    stamp: str = "modified_ts", only_newer: bool = False,
) -> DataFrame:
    """MERGE: matched keys take the source values (NULLs included) and keep ``stamp``;
    unmatched source keys are inserted with ``stamp = inserted_at``; other target rows stay.

    With ``only_newer`` a matched row changes only if the source's ``_version``
    is greater than the target's, which makes repeated or out-of-order merges
    give the same table.
    """
    t = target.select(key, *values, stamp, "_version").withColumn("_in_t", F.lit(True)).alias("t")
    s = source.select(key, *values, "_version").withColumn("_in_s", F.lit(True)).alias("s")
    j = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    in_t, in_s = F.col("t._in_t").isNotNull(), F.col("s._in_s").isNotNull()
    take_s = in_s & ~in_t
    if only_newer:
        take_s = take_s | (in_s & in_t & (F.col("s._version") > F.col("t._version")))
    else:
        take_s = take_s | (in_s & in_t)
    return j.select(
        F.when(in_t, F.col(f"t.{key}")).otherwise(F.col(f"s.{key}")).alias(key),
        *[F.when(take_s, F.col(f"s.{v}")).otherwise(F.col(f"t.{v}")).alias(v) for v in values],
        F.when(in_t, F.col(f"t.{stamp}")).otherwise(inserted_at.cast("timestamp_ntz")).alias(stamp),
        F.when(take_s, F.col("s._version")).otherwise(F.col("t._version")).alias("_version"),
    )


def change_feed(before: DataFrame, after: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Net changes between two states: INSERT, DELETE, or an update as a flagged DELETE/INSERT pair.

    Values compare null-safely and exactly; unchanged keys give nothing.
    """
    b = before.select(key, *values).withColumn("_in_b", F.lit(True)).alias("b")
    a = after.select(key, *values).withColumn("_in_a", F.lit(True)).alias("a")
    j = b.join(a, F.col(f"b.{key}") == F.col(f"a.{key}"), "full_outer")
    in_b, in_a = F.col("b._in_b").isNotNull(), F.col("a._in_a").isNotNull()
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"b.{v}").eqNullSafe(F.col(f"a.{v}"))
    changed = in_b & in_a & ~same

    def row(side: str, action: str, is_update: Column) -> Column:
        return F.struct(
            F.col(f"{side}.{key}").alias(key),
            F.lit(action).alias("action"),
            is_update.alias("is_update"),
            *[F.col(f"{side}.{v}").alias(v) for v in values],
        )

    events = F.when(in_a & ~in_b, F.array(row("a", "INSERT", F.lit(False)))).when(
        in_b & ~in_a, F.array(row("b", "DELETE", F.lit(False)))
    ).when(changed, F.array(row("b", "DELETE", F.lit(True)), row("a", "INSERT", F.lit(True))))
    return j.select(F.explode(events).alias("c")).select("c.*")


def filter_changes(feed: DataFrame, kind: str) -> DataFrame:
    """'updates': both halves of each update pair; 'deletes': plain deletes."""
    if kind == "updates":
        return feed.where(F.col("is_update"))
    if kind == "deletes":
        return feed.where((F.col("action") == "DELETE") & ~F.col("is_update"))
    raise ValueError(f"unknown change kind: {kind}")


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """UPDATE ... SET ... WHERE: one projection, so every assignment reads the old row."""
    return df.select(
        *[
            (F.when(condition, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in df.columns
        ]
    )
