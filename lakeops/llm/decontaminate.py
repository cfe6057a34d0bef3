"""Find short test items inside long documents.

An item is found in a document that holds most of the item's word shingles. Items are partitioned by size; for
each partition, documents are cut into overlapping windows not much longer than the partition's items, so that
MinHash, which compares sets as wholes, can see a short item in a long document. An item and a window that agree
on any minimum are a candidate, which is then verified by exact containment of the item's shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.wordhash import distinct, hash_shingles, hash_words, mix, text_slices

CONTAINMENT = 0.8
MINIMA = 32
ITEMS_AT_ONCE = 10_000
#: A window is so many steps long and one starts at every step; all steps but one hold the partition's largest item.
STEPS = 4
_SEEDS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_NONE = np.uint64(2**64 - 1)
_FILTER_BITS = np.uint64((1 << 20) - 1)


class ItemIndex:
    """MinHash index over a bounded block of items, by size partition."""

    def __init__(self, ids: list[int], texts: pa.Array, containment: float = CONTAINMENT):
        shingles = hash_shingles(hash_words(texts))
        self.ids, self.containment = ids, containment
        self.items = [distinct(shingles.hashes[a:b]) for a, b in zip(shingles.offsets[:-1], shingles.offsets[1:])]
        self.partitions = []
        sizes = np.array([len(x) for x in self.items], np.int64)
        powers = np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        for power in distinct(powers[sizes > 0]):
            members = np.flatnonzero((sizes > 0) & (powers == power))
            minima = np.array([[(self.items[i] * seed).min() for seed in _SEEDS] for i in members])
            order = np.argsort(minima, axis=None)
            seen = np.zeros(int(_FILTER_BITS) + 1, bool)
            seen[minima & _FILTER_BITS] = True
            step = -(-int(sizes[members].max()) // (STEPS - 1))
            self.partitions.append((step, seen, minima.ravel()[order], members[order // MINIMA]))

    def search(self, texts: pa.Array) -> list[list[tuple[int, float]]]:
        """For each text, the items found in it with the share of their shingles that it holds."""
        shingles = hash_shingles(hash_words(texts))
        found: list[list[tuple[int, float]]] = [[] for _ in range(len(texts))]
        last, own = -1, shingles.hashes[:0]
        for row, item in self.candidates(shingles):
            if row != last:
                last, own = row, distinct(shingles.hashes[shingles.offsets[row] : shingles.offsets[row + 1]])
            wanted = self.items[item]
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            share = float(np.mean(own[at] == wanted))
            if share >= self.containment:
                found[row].append((self.ids[item], share))
        return found

    def candidates(self, shingles) -> list[tuple[int, int]]:
        """Pairs of text and item of which some window agrees with the item on a minimum."""
        pairs: set[tuple[int, int]] = set()
        for step, seen, minima, items in self.partitions if len(shingles.hashes) else ():
            steps = -(-shingles.counts // step)
            owner = np.repeat(np.arange(len(steps)), steps)
            within = np.arange(len(owner)) - (np.cumsum(steps) - steps)[owner]
            starts = shingles.offsets[owner] + within * step
            apart = np.arange(len(owner)) + owner * (STEPS - 1)  # windows don't reach into the next text
            least = np.full(len(owner) + len(steps) * (STEPS - 1) + STEPS, _NONE)
            for seed in _SEEDS:
                least[apart] = np.minimum.reduceat(shingles.hashes * seed, starts)
                windows = reduce(np.minimum, (least[i : len(least) - STEPS + i + 1] for i in range(STEPS)))[apart]
                hits = np.flatnonzero(seen[windows & _FILTER_BITS])
                if len(hits):
                    low, high = (np.searchsorted(minima, windows[hits], side) for side in ("left", "right"))
                    for hit, a, b in zip(hits[high > low], low[high > low], high[high > low]):
                        pairs.update((int(owner[hit]), int(item)) for item in items[a:b])
        return sorted(pairs)


def item_blocks(spark: SparkSession, benchmark: DataFrame, containment: float = CONTAINMENT) -> list[Broadcast]:
    """The test items as indexes of about ITEMS_AT_ONCE items each; every block is one pass over a text column."""
    blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    parts = (benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).select("item_id", "text").toArrow() for i in range(blocks))
    return [spark.sparkContext.broadcast(ItemIndex(p["item_id"].to_pylist(), p["text"].combine_chunks(), containment)) for p in parts]


def items_found(index: Broadcast, text: str = "text") -> Column:
    """An array column of (item_id, containment) for the items of one block that a text holds."""

    @F.arrow_udf("array<struct<item_id: bigint, containment: double>>")
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
        found = (row for a, b in text_slices(texts) for row in index.value.search(texts[a:b]))
        return pa.array([[{"item_id": i, "containment": share} for i, share in row] for row in found], kind)

    return search(F.col(text))


def find_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row for each document and test item found in it: doc_id, item_id, containment.

    Texts of fewer than five words have one shingle of all their words; null and empty texts and items match
    nothing. Repeated documents and items give repeated rows.
    """
    found = [
        docs.select("doc_id", F.explode(items_found(index)).alias("found")).select("doc_id", "found.*")
        for index in item_blocks(spark, benchmark, containment)
    ]
    return reduce(DataFrame.unionAll, found)


def without_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents, columns unchanged, in which no test item is found."""
    for index in item_blocks(spark, benchmark, containment):
        docs = docs.where(F.size(items_found(index)) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Test items found in the documents of the corpus."""
    return find_items(spark, spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
