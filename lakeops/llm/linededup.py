"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

Lines are compared as sets of word shingles. If two sets have a Jaccard similarity of at least t then, with all
shingles in one fixed order, they share k among the first n - ceil(t n) + k of their n. A first pass takes hash
order and finds the few lines that have k such shingles in common with different lines. Among those, shingles are ordered by
rarity, lines that share a rare shingle are joined, length and position bound the overlap that is still possible, and
what remains is verified. Lines are first compared with the earliest line of each rare shingle only, which settles
large groups of alike lines without pairing them all; the lines still open are then joined with every earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.hashfilter import hash_filter, in_filter
from lakeops.llm.neardup import weigh, written
from lakeops.llm.wordhash import Tokens, bound_batches, distinct, hash_shingles, hash_words, mix, text_slices
from lakeops.session import new_work_dir

SIMILARITY = 0.8
#: A line is compared if so many of its first shingles are shared, or this part of all it has.
LEAST_SHARED, SHARED_PART = 3, 0.1
#: Shingles are gathered in so many parts at least, one for each so many bytes of text; a task holds so many of them.
LEAST_PARTS, PART_BYTES, HELD_SHINGLES = 1 << 11, 1 << 27, 1 << 18
#: A moved shingle is 8 bytes: 40 bits of its hash, less what its part tells, then 35 bits of its line's key.
HASH_BITS, LINE_BITS = 40, np.uint64(35)
LINE = "doc_id long, digest long, place int, key long, shingles array<long>"


class Lines(NamedTuple):
    """Lines with words: their text's row, their place in it, a key of their set, and the set in hash order."""

    rows: np.ndarray
    places: np.ndarray
    keys: np.ndarray
    sets: Tokens

    @classmethod
    def read(cls, texts: pa.Array) -> Lines:
        parts = pc.split_pattern(pc.fill_null(texts, pa.scalar("", texts.type)), "\n")
        counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
        words = hash_words(pc.list_flatten(parts))
        owners, hashes, _ = weigh(hash_shingles(words))
        full = np.flatnonzero(words.counts)
        offsets = np.append(np.searchsorted(owners, full), len(owners))
        keys = mix(np.add.reduceat(mix(hashes), offsets[:-1])) if len(hashes) else hashes
        rows = np.repeat(np.arange(len(texts)), counts)[full]
        return cls(rows, full - (np.cumsum(counts) - counts)[rows], keys.view(np.int64), Tokens(hashes, offsets))

    def heads(self, similarity: float) -> np.ndarray:
        """Which shingles are among the first of their set, where a similar set shares ``expected`` ones."""
        n = self.sets.counts
        size = n - shared_size(n, similarity) + expected(n, similarity)
        return np.arange(len(self.sets.hashes)) - self.sets.offsets[:-1][self.sets.owners] < size[self.sets.owners]

    def suspects(self, shared: np.ndarray, similarity: float) -> np.ndarray:
        """Which lines may be similar to a different one, given which shingles are shared among the first of two lines."""
        found = np.bincount(self.sets.owners[shared & self.heads(similarity)], minlength=len(self.keys))
        return found >= expected(shared_size(self.sets.counts, similarity), similarity)  # as many as the smallest similar set looks at


def shared_size(n: np.ndarray, similarity: float) -> np.ndarray:
    """How many of its n shingles a set has at least in common with a similar one, which is also the least size of that."""
    return np.ceil(n * similarity - 1e-9).astype(np.int64)


def expected(n: np.ndarray, similarity: float) -> np.ndarray:
    """How many shared shingles are looked for in a set of n."""
    return np.minimum(shared_size(n, similarity), np.maximum(LEAST_SHARED, np.ceil(n * SHARED_PART).astype(np.int64)))


def outermost(entries: np.ndarray) -> np.ndarray:
    """The least and the greatest line of each shingle, in order; they differ if different lines have it."""
    entries = distinct(entries)
    new = np.diff(entries >> LINE_BITS, prepend=~entries[:1] >> LINE_BITS) != 0
    return entries[new | np.append(new[1:], True)]


def first_shingles(texts: Iterator[pa.Array], parts: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """The first shingles of all lines with their lines, packed by part of the hash: part, entries."""
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        hashes, lines = map(np.concatenate, zip(*held))
        own = (hashes % np.uint64(parts)).astype(np.int64)
        order = np.argsort(own, kind="stable")
        entries = (hashes // np.uint64(parts) << LINE_BITS | lines >> np.uint64(64) - LINE_BITS)[order]
        starts = np.flatnonzero(np.diff(own[order], prepend=-1))
        return pa.RecordBatch.from_pydict({"part": own[order][starts], "entries": [outermost(e).tobytes() for e in np.split(entries, starts[1:])]})

    for batch in texts:
        for a, b in text_slices(batch):
            lines = Lines.read(batch[a:b])
            first = lines.heads(similarity)
            held.append((lines.sets.hashes[first] % np.uint64(1 << HASH_BITS), lines.keys[lines.sets.owners[first]].view(np.uint64)))
            size += len(held[-1][0])
            if size >= HELD_SHINGLES:
                yield packed()
                held, size = [], 0
    if size:
        yield packed()


def shared_shingles(spark: SparkSession, docs: DataFrame, similarity: float) -> Broadcast:
    """A filter, of a fixed size, that holds every shingle found among the first of two different lines."""
    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, length // PART_BYTES)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return first_shingles((batch["text"] for batch in batches), parts, similarity)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, size = None, [], 0

        def shared() -> pa.RecordBatch:
            entries = outermost(np.concatenate(held))
            twice = np.flatnonzero(np.diff(entries >> LINE_BITS) == 0)
            return pa.RecordBatch.from_pydict({"shingle": ((entries[twice] >> LINE_BITS) * np.uint64(parts)).astype(np.int64) + part})

        for batch in batches:
            for number, entries in zip(batch["part"].to_pylist(), batch["entries"]):
                if number != part:
                    if held:
                        yield shared()
                    part, held, size = number, [], 0
                held.append(np.frombuffer(entries.as_buffer(), np.uint64))
                size += len(held[-1])
                if size >= HELD_SHINGLES:
                    held = [outermost(np.concatenate(held))]
                    size = 0
        if held:
            yield shared()

    gathered = docs.select("text").mapInArrow(emit, "part long, entries binary").repartition("part").sortWithinPartitions("part")
    return hash_filter(spark, gathered.mapInArrow(find, "shingle long"), "shingle")


def read_lines(docs: DataFrame, shared: Broadcast, similarity: float) -> DataFrame:
    """Every line with words; only those that may be similar to a different one carry their set."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                lines = Lines.read(batch["text"][a:b])
                suspect = lines.suspects(in_filter(shared, lines.sets.hashes), similarity)
                sizes = np.where(suspect, lines.sets.counts, 0)
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32(), mask=np.append(~suspect, False))
                sets = pa.ListArray.from_arrays(offsets, pa.array(lines.sets.hashes[suspect[lines.sets.owners]].view(np.int64)))
                own = batch[a:b].select(["doc_id", "digest"]).take(pa.array(lines.rows))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(lines.places, pa.int32()), pa.array(lines.keys), sets], ["doc_id", "digest", "place", "key", "shingles"])

    return docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").mapInArrow(emit, LINE)


def similar_lines(spark: SparkSession, suspects: DataFrame, similarity: float, work: str) -> DataFrame:
    """Keys of the lines (key, first, shingles) that are similar to an earlier one."""
    shared = suspects.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("lines")).where("lines > 1")
    held = suspects.select("key", F.explode("shingles").alias("shingle")).join(shared, "shingle")
    ordered = held.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("lines", "shingle"))).alias("by_rarity"))  # at most the line's own shingles
    lines = suspects.select("key", "first", F.size("shingles").alias("n")).join(ordered, "key")
    # shingles that no other line has are the rarest: they come first, and only their number matters
    lines = lines.withColumn("own", F.col("n") - F.size("by_rarity"))
    left = F.col("n") - F.ceil(F.col("n") * F.lit(similarity) - 1e-9).cast("int") + 1 - F.col("own")
    heads = lines.select("key", "first", "n", "own", F.posexplode(F.slice("by_rarity", 1, F.greatest(left, F.lit(0)))).alias("place", "rare"))
    heads = heads.withColumn("at", F.col("own") + F.col("place"))
    heads = written(spark, heads.select("key", "first", "n", "at", F.col("rare.shingle").alias("shingle")), f"{work}/heads")
    wanted = lambda a, b: F.lit(similarity / (1 + similarity)) * (a + b) - 1e-9  # the overlap of two sets that are just similar
    possible = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) >= wanted(F.col("a.n"), F.col("b.n"))
    long_enough = F.least("a.n", "b.n") >= F.lit(similarity) * F.greatest("a.n", "b.n") - 1e-9
    match = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("b.first") < F.col("a.first")) & long_enough & possible

    def verified(lines: DataFrame, others: DataFrame, name: str) -> DataFrame:
        pairs = lines.alias("a").join(others.alias("b"), match).select(F.col("a.key").alias("key"), F.col("b.key").alias("earlier")).distinct()
        pairs = written(spark, pairs, f"{work}/{name}")  # so that its size is known, and only sets in a pair are moved
        sets = suspects.join(pairs.select("key").unionAll(pairs.select("earlier")), "key", "left_semi")
        later, earlier = sets.select("key", F.col("shingles").alias("own")), sets.select(F.col("key").alias("earlier"), F.col("shingles").alias("theirs"))
        overlap = F.size(F.array_intersect("own", "theirs"))
        return pairs.join(later, "key").join(earlier, "earlier").where(overlap >= wanted(F.size("own"), F.size("theirs"))).select("key").distinct()

    earliest = heads.groupBy("shingle").agg(F.min(F.struct("first", "key", "n", "at")).alias("e")).select("shingle", "e.*")
    settled = written(spark, verified(heads, earliest, "first-pairs"), f"{work}/settled")
    return settled.unionAll(verified(heads.join(settled, "key", "left_anti"), heads, "pairs"))


def repeated_lines(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Places of the lines to remove: doc_id, digest, places. Earlier means a smaller doc_id, then an earlier line."""
    bound_batches(spark)
    work = new_work_dir(spark, "linededup")
    at = F.struct("doc_id", "digest", "place")
    lines = written(spark, read_lines(docs, shared_shingles(spark, docs, similarity), similarity), f"{work}/lines")
    firsts = lines.groupBy("key").agg(F.min(at).alias("first"))
    sets = lines.where("shingles IS NOT NULL").groupBy("key").agg(F.min(F.struct("doc_id", "digest", "place", "shingles")).alias("s"))
    suspects = written(spark, sets.select("key", F.struct("s.doc_id", "s.digest", "s.place").alias("first"), "s.shingles"), f"{work}/suspects")
    similar = written(spark, similar_lines(spark, suspects, similarity, work), f"{work}/similar").withColumn("similar", F.lit(True))
    judged = lines.drop("shingles").join(firsts.join(similar, "key", "left"), "key")
    again = judged.where(F.coalesce("similar", F.lit(False)) | (F.col("first") < at))
    return again.groupBy("doc_id", "digest").agg(F.array_sort(F.collect_set("place")).alias("places"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with repeated lines cut from their text, and n_removed, the number of lines cut (in place of a column of that name).

    A line goes if an earlier one has the same or similar shingles (case, punctuation and white space don't count). Lines of fewer
    than five words have one shingle of all their words, so only their exact repeats go. Lines without words stay, and so do null texts. Rows that repeat both id and text count as one document.
    """
    places = repeated_lines(spark, docs.select("doc_id", "text"), similarity)
    rows = docs.select(F.struct("*").alias("doc"))  # so that no column of the documents clashes with one of the places
    joined = rows.join(places, F.col("doc.doc_id").eqNullSafe(places.doc_id) & (F.xxhash64("doc.text") == places.digest), "left")
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("places", i)), "\n")
    text = F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(kept)
    others = [c for c in docs.columns if c != "n_removed"]
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in others), F.coalesce(F.size("places"), F.lit(0)).alias("n_removed"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """The repeated lines of every document of the corpus: doc_id, n_removed and the places of the lines, from 0."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    places = repeated_lines(spark, docs)
    rows = docs.select("doc_id", F.xxhash64("text").alias("digest"))
    joined = rows.join(places, rows.doc_id.eqNullSafe(places.doc_id) & (rows.digest == places.digest), "left")
    return joined.select(rows.doc_id, F.coalesce(F.size("places"), F.lit(0)).alias("n_removed"), F.coalesce("places", F.array().cast("array<int>")).alias("places"))
