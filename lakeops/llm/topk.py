"""Exact search for the vectors with the highest inner product, by accumulation term by term.

Every entry of a vector is a term with a weight. A task holds one group of vectors as postings: for each term, which
vectors have it and with what weight. The queries pass by; for every term of a query, its weighted postings are added
to an array with one score for each vector of the group. The best few scores of each group are selected and merged.
No pair is skipped, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.llm.neardup import written
from lakeops.llm.vectors import common_size, pack, unpack, whole_steps
from lakeops.session import new_work_dir

#: Entries are compared in steps of 1/256.
STEPS = 256
BEST = 5
#: Vectors are dealt to groups of about so many, which one task holds in memory, but to ``LEAST_GROUPS`` at least.
GROUP_ROWS = 250_000
LEAST_GROUPS = 12
#: So many scores are kept at a time: several queries times a part of the group.
SCORES = 1 << 16
BLOCK_ROWS = 1 << 13
FOUND = "query_row long, query_id long, vec_id long, row long, score long"


class Postings:
    """A block of vectors by term, with their rows and ids."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.rows, self.ids = rows, ids
        self.longest = float(np.sqrt(np.square(vectors.astype(float)).sum(1).max(initial=0)))
        self.terms = []
        for weights in np.ascontiguousarray(vectors.T):
            held = np.flatnonzero(weights)
            everyone = 2 * len(held) > len(weights)  # then zeros are cheaper than places
            self.terms.append((slice(None) if everyone else held, weights if everyone else weights[held]))

    def scores(self, queries: np.ndarray) -> np.ndarray:
        """Inner products of all queries with all vectors of the block, exactly."""
        largest = self.longest * float(np.sqrt(np.square(queries.astype(float)).sum(1).max(initial=0)))
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64  # exact for whole numbers so large
        totals = np.zeros((len(queries), len(self.rows)), kind)
        for (places, weights), wanted in zip(self.terms, queries.T.astype(kind)):
            if len(weights) and wanted.any():
                totals[:, places] += np.multiply.outer(wanted, weights.astype(kind))
        return totals

    def best(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The k highest scores of each query, without its own row: query, place in the block, score."""
        totals, order = self.scores(queries), []
        at = np.minimum(np.searchsorted(self.rows, own), len(self.rows) - 1)  # rows are in order
        itself = np.where(self.rows[at] == own, at, -1)
        for query, scores in enumerate(totals):
            least = scores[np.argpartition(scores, -k - 1)[-k - 1 :]].min() if len(scores) > k + 1 else scores.min()
            places = np.flatnonzero(scores >= least)  # k + 1 of them, as one may be the query itself, and all that tie with the last
            places = places[places != itself[query]]
            places = places[np.lexsort((self.rows[places], self.ids[places], -scores[places]))[:k]]
            order.append((np.full(len(places), query), places, scores[places].astype(np.int64)))
        return tuple(map(np.concatenate, zip(*order)))


def read_postings(rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> list[Postings]:
    order = np.argsort(rows)
    parts = [order[i : i + BLOCK_ROWS] for i in range(0, len(order), BLOCK_ROWS)]
    return [Postings(rows[part], ids[part], vectors[part]) for part in parts]


def search_groups(dealt: DataFrame, size: int, k: int) -> DataFrame:
    """The k best vectors of each group for each query in it; ``dealt`` has the vectors of a group before its queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, blocks = None, [], []
        for batch in batches:
            groups, asks = (batch[c].to_numpy(zero_copy_only=False) for c in ("group", "asks"))
            rows = batch["row"].to_numpy()
            ids = batch["vec_id"].fill_null(np.iinfo(np.int64).max).to_numpy()  # a missing id comes last
            vectors = unpack(batch["steps"], size)
            cuts = np.flatnonzero((np.diff(groups) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(rows)]):
                if start == stop:
                    continue
                if groups[start] != group:
                    group, held, blocks = groups[start], [], []
                part = slice(start, stop)
                if not asks[start]:
                    held.append((rows[part], ids[part], vectors[part]))
                    continue
                if held:
                    blocks, held = read_postings(*map(np.concatenate, zip(*held))), []
                for block in blocks:
                    step = max(1, SCORES // len(block.rows))
                    for first in range(start, stop, step):
                        some = slice(first, min(stop, first + step))
                        query, place, score = block.best(rows[some], vectors[some], k)
                        yield pa.RecordBatch.from_pydict({
                            "query_row": rows[some][query], "query_id": ids[some][query],
                            "vec_id": pa.array(block.ids[place], mask=block.ids[place] == np.iinfo(np.int64).max),
                            "row": block.rows[place], "score": score,
                        })

    return dealt.mapInArrow(search, FOUND)


def nearest(spark: SparkSession, vectors: DataFrame, queries: Column, k: int = BEST) -> DataFrame:
    """The k vectors with the highest inner product for each query row: query_id, rank (from 1), vec_id, score.

    ``vectors`` has vec_id and embedding; ``queries`` tells which of its rows ask. Every other row is a candidate, all
    of them if there are fewer than k. Entries count in steps of 1/256, so scores are whole numbers. Ties go to the
    smaller vec_id, and a missing id comes last. Rows that repeat an id or a vector each ask and are each found. Vectors
    that are null, of another size than most, or that hold a null or non-finite entry take no part.
    """
    size, work = common_size(vectors, "embedding"), new_work_dir(spark, "topk")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, steps = whole_steps(batch["embedding"], size, STEPS)
            own = batch.select(["row", "vec_id", "asks"]).take(pa.array(places))
            yield pa.RecordBatch.from_arrays([*own.columns, pack(steps)], ["row", "vec_id", "asks", "steps"])

    marked = vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.coalesce(queries, F.lit(False)).alias("asks"), "embedding")
    packed = written(spark, marked.mapInArrow(emit, "row long, vec_id long, asks boolean, steps binary"), f"{work}/packed")
    groups = max(LEAST_GROUPS, -(-packed.count() // GROUP_ROWS))
    held = packed.select(F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"), F.lit(False).alias("asks"), "row", "vec_id", "steps")
    asking = packed.where("asks").select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"), "asks", "row", "vec_id", "steps")
    dealt = held.unionAll(asking).repartition(groups, "group").sortWithinPartitions("group", "asks")
    order = Window.partitionBy("query_row", "query_id").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
    ranked = search_groups(dealt, size, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding of the corpus among all others."""
    return nearest(spark, spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
