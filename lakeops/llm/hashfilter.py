"""A filter of fixed size over the hashes of a column, small enough for every task; it may hold a few others too."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Two hashes that fall on one bit can't be told apart, so what passes the filter is still compared exactly.
FILTER_BITS = 1 << 27


def hash_filter(spark: SparkSession, hashes: DataFrame, column: str) -> Broadcast:
    """A filter, of a fixed size, that holds every hash of a column."""
    bit = F.pmod(column, F.lit(FILTER_BITS)) + 1  # the functions below count from 1
    bits = hashes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    parts = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for part, found in bits.toPandas().itertuples(index=False):
        parts[part - 1] = np.frombuffer(found, np.uint8)
    return spark.sparkContext.broadcast(parts.ravel())


def in_filter(held: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter may hold: all that it holds, and a few others."""
    bit = hashes.view(np.int64) % FILTER_BITS
    return (held.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0
