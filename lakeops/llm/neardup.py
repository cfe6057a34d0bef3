"""Near-duplicate documents by weighted similarity of their word shingles.

Shingles of five words weigh their count in the text times their inverse document frequency. Improved consistent
weighted sampling draws, for each of many random functions, one shingle and one weight level, so that two texts
agree on a draw with a probability equal to their weighted Jaccard similarity. Each band combines six of the draws;
texts that share a band are candidates; those that agree on enough single draws are compared exactly, and links join
texts into classes.
A crowded band is first compared with a few of its texts, which finds its large classes; then all its texts that are
still in different classes are compared. The largest bands do this in blocks of texts, which return only the similar
pairs: no row is made for any other pair, though the work in a group of texts that are all just too different to be linked still
grows with the square of its size. Copies are collapsed before any of this, so a text that occurs a million
times is searched for once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.hashfilter import hash_filter, in_filter
from lakeops.llm.wordhash import Tokens, bound_batches, distinct, hash_shingles, hash_words, mix, text_slices
from lakeops.session import new_work_dir

SIMILARITY = 0.8
DRAWS = 36
BANDS = 24
#: The draws of each band; every draw is in four of them.
BAND_DRAWS = np.concatenate([np.random.default_rng(seed).permutation(DRAWS).reshape(-1, 6) for seed in range(4)])
#: Four bits of every draw are kept in so many integers, to compare single draws.
CHECKS = 3
#: Bands that the first turn looks at; it finds most large classes.
FIRST_BANDS = 4
#: Document frequencies are counted by this many hash buckets, as in Spark's own hashed term frequencies.
BUCKETS = 1 << 18
#: Shingles found in a smaller share of the texts weigh as much as those found in this one, however many texts there are.
LEAST_SHARE = 0.001
#: Texts of a band that all its other texts are compared with, once the first turn has found the large classes.
PIVOTS = 16
#: Bands are compared in blocks of about so many texts by so many, so that a crowded one is spread over many tasks.
BLOCK = 1000
#: Bands of more texts are compared a block at a time, the others pair by pair.
CROWD = 200
#: Shingles that a block looks at together.
BLOCK_SHINGLES = 2048
_SEEDS = mix(np.arange(1, DRAWS + 1, dtype=np.uint64)) | np.uint64(1)


def _gamma_quantiles(n: int) -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2 in the middle of n equal steps, by bisection."""
    wanted, low, high = (np.arange(n) + 0.5) / n, np.zeros(n), np.full(n, 60.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < wanted
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return (low + high) / 2


def weigh(shingles: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text with their counts: owners, hashes, counts, ordered by owner."""
    order = np.lexsort((shingles.hashes, owners := shingles.owners))
    hashes = shingles.hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(new)
    return owners[first], hashes[first], np.diff(np.append(first, len(hashes)))


def document_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """In how many texts each shingle bucket occurs, over all rows; the last entry counts the texts."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for a, b in text_slices(batch[text]):
                shingles = hash_shingles(hash_words(batch[text][a:b]))
                cells = np.sort(shingles.owners * BUCKETS + (shingles.hashes % np.uint64(BUCKETS)).astype(np.int64))
                totals[:-1] += np.bincount(cells[np.diff(cells, prepend=-1) != 0] % BUCKETS, minlength=BUCKETS)
            totals[-1] += len(batch)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": totals[seen]})

    rows = docs.select(text).mapInArrow(tally, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(BUCKETS + 1, np.int64)
    totals[rows.bucket] = rows.n
    return totals


def add_single(shared: np.ndarray, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Adds the weight of each shingle that only one left text has to the pairs of that text; returns the other left shingles.

    Each side has the texts and hashes of its shingles, the right one their weights too.
    """
    (owners, hashes), (others, theirs, weights) = left, right
    known, first, texts = np.unique(hashes, return_index=True, return_counts=True)
    if len(known):
        at = np.minimum(np.searchsorted(known, theirs), len(known) - 1)
        single = np.flatnonzero((known[at] == theirs) & (texts[at] == 1))
        np.add.at(shared, (owners[first[at[single]]], others[single]), weights[single])
    return known[texts > 1]


class Sampler:
    """Consistent weighted samples and exact weighted similarity under one set of document frequencies."""

    def __init__(self, frequencies: np.ndarray):
        found = np.maximum(frequencies[:-1] - np.median(frequencies[:-1]), 1)  # rare shingles add about as much to every bucket
        self.idf = 1 - np.log(np.clip((1 + found) / (1 + frequencies[-1]), LEAST_SHARE, 1))
        steps = _gamma_quantiles(1 << 16)
        self.rate, self.log_level = steps, np.log(steps)

    def weights(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return counts * self.idf[(hashes % np.uint64(BUCKETS)).astype(np.int64)]

    def sketch(self, texts: pa.Array) -> tuple[list[bytes | None], np.ndarray]:
        """Per text, a 16-byte key of its word sequence (null without words), then a hash for each band and, in
        CHECKS more integers, four bits of every draw."""
        shingles = hash_shingles(hash_words(texts))
        keys: list[bytes | None] = [None] * len(texts)
        bands = np.zeros((len(texts), BANDS + CHECKS), np.int64)
        full = np.flatnonzero(shingles.counts)
        if not len(full):
            return keys, bands
        at = np.arange(len(shingles.hashes)) - shingles.offsets[shingles.owners]
        placed = mix(shingles.hashes + at.astype(np.uint64) * _SEEDS[0])
        halves = [mix(np.add.reduceat(placed * seed ^ (placed >> np.uint64(32)), shingles.offsets[full])) for seed in _SEEDS[1:3]]
        for i, key in zip(full, np.stack(halves, 1)):
            keys[i] = key.tobytes()
        owners, hashes, counts = weigh(shingles)
        log_weights = np.log(self.weights(hashes, counts))
        starts = np.searchsorted(owners, full)
        sizes = np.diff(np.append(starts, len(owners)))
        draws = np.zeros((len(full), DRAWS), np.uint64)
        nibbles = np.zeros((len(full), CHECKS), np.uint64)
        for k, seed in enumerate(_SEEDS):
            bits = mix(hashes * seed)
            rate = self.rate[bits & np.uint64(0xFFFF)]
            shift = ((bits >> np.uint64(32)) & np.uint64(0xFFFFFF)) / float(1 << 24)
            level = np.floor(log_weights / rate + shift)
            cost = self.log_level[(bits >> np.uint64(16)) & np.uint64(0xFFFF)] - rate * (level - shift + 1)
            hits = np.flatnonzero(cost == np.repeat(np.minimum.reduceat(cost, starts), sizes))
            hit = hits[np.searchsorted(hits, starts)]
            draws[:, k] = mix(hashes[hit] + level[hit].astype(np.int64).astype(np.uint64) * _SEEDS[0])
            nibbles[:, k % CHECKS] |= (draws[:, k] >> np.uint64(60)) << np.uint64(4 * (k // CHECKS))
        for band, chosen in enumerate(BAND_DRAWS):
            bands[full, band] = mix((draws[:, chosen] * _SEEDS[chosen]).sum(1) + np.uint64(band)).view(np.int64)
        bands[full, BANDS:] = nibbles.view(np.int64)
        return keys, bands

    def similarity(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Weighted Jaccard similarity of each pair of texts: shared weight over joint weight."""
        sides = []
        for texts in (left, right):
            owners, hashes, counts = weigh(hash_shingles(hash_words(texts)))
            cells = mix(hashes + owners.astype(np.uint64) * _SEEDS[0])
            order = np.argsort(cells)
            sides.append((cells[order], owners[order], hashes[order], counts[order]))
        (cells, owners, hashes, counts), (others, _, _, their) = sides
        total = sum(np.bincount(o, self.weights(h, c), minlength=len(left)) for _, o, h, c in sides)
        if not len(others):
            return np.zeros(len(left))
        at = np.minimum(np.searchsorted(others, cells), len(others) - 1)
        both = others[at] == cells
        shared = np.bincount(owners[both], self.weights(hashes[both], np.minimum(counts[both], their[at[both]])), minlength=len(left))
        return shared / np.maximum(total - shared, 1e-12)

    def similarities(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Weighted Jaccard similarity of every text of one side with every text of the other.

        Most shingles are in one text only, even among alike texts. Only the others are compared as a table of all
        texts by all shingles, so the time of a block depends less on how many texts it has.
        """
        sides, totals = [], []
        for texts in (left, right):
            owners, hashes, counts = weigh(hash_shingles(hash_words(texts)))
            totals.append(np.bincount(owners, self.weights(hashes, counts), minlength=len(texts)))
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)  # a repeated shingle counts as several
            hashes = np.repeat(hashes, counts)
            sides.append((np.repeat(owners, counts), mix(hashes + nth.astype(np.uint64) * _SEEDS[0]), self.weights(hashes, 1)))
        shared = np.zeros((len(left), len(right)))
        repeated = add_single(shared, sides[0][:2], sides[1])
        both = np.intersect1d(repeated, distinct(sides[1][1]), assume_unique=True)
        for start in range(0, len(both), BLOCK_SHINGLES):
            part, held = both[start : start + BLOCK_SHINGLES], []
            for texts, (owners, cells, weights) in zip((left, right), sides):
                at = np.minimum(np.searchsorted(part, cells), len(part) - 1)
                found = part[at] == cells
                held.append(np.zeros((len(texts), len(part))))
                held[-1][owners[found], at[found]] = 1 if len(held) > 1 else weights[found]
            shared += held[0] @ held[1].T
        return shared / np.maximum(totals[0][:, None] + totals[1] - shared, 1e-12)


def sketch_column(sampler: Broadcast, text: str = "text") -> Column:
    @F.arrow_udf("struct<key: binary, bands: array<bigint>>")
    def sketch(texts: pa.Array) -> pa.Array:
        keys, bands = [], [np.zeros((0, BANDS + CHECKS), np.int64)]
        for a, b in text_slices(texts):
            k, v = sampler.value.sketch(texts[a:b])
            keys += k
            bands.append(v)
        values = np.concatenate(bands)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * (BANDS + CHECKS), pa.int32()), pa.array(values.ravel()))
        return pa.StructArray.from_arrays([pa.array(keys, pa.binary()), lists], ["key", "bands"])

    return sketch(F.col(text))


def similarity_column(sampler: Broadcast, left: str, right: str) -> Column:
    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
        parts = [sampler.value.similarity(a[i:j], b[i:j]) for i, j in text_slices(a)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return similarity(F.col(left), F.col(right))


def agreeing(a: Column, b: Column, similarity: float) -> Column:
    """Whether two texts agree on as many draws as similar ones do: all but four standard deviations of the expected number."""
    apart = F.lit(0)
    for i in range(CHECKS):
        bits = a[i].bitwiseXOR(b[i])
        bits = bits.bitwiseOR(F.shiftright(bits, 1))
        bits = bits.bitwiseOR(F.shiftright(bits, 2))  # the lowest bit of each four now tells whether any of them differs
        apart += F.bit_count(bits.bitwiseAND(F.lit(int("1" * (DRAWS // CHECKS), 16))))
    return DRAWS - apart >= DRAWS * similarity - 4 * (DRAWS * similarity * (1 - similarity)) ** 0.5


def written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """The rows as a table in the shared work folder, which cuts the lineage and outlives lost executors."""
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def link_classes(spark: SparkSession, links: DataFrame, work: str) -> DataFrame:
    """Connected classes of (a, b) links: (key, root), where root is the least key of the class.

    Each turn points every node's larger neighbours, then every node's smaller ones, at the least of them, until
    all links end in roots; the number of turns grows with the logarithm of the longest chain.
    """
    turn, before = 0, None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(roots, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(roots.toDF("a", "b"))
        links = written(spark, small.where("a <> b").distinct(), f"{work}/turn-{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("key"), F.col("b").alias("root"))
        turn, before = turn + 1, now


def open_bands(members: DataFrame) -> DataFrame:
    """Bands where classes meet: band, top (the largest class), n (texts) and rest (texts of other classes)."""
    sizes = members.groupBy("band", "root").agg(F.count("*").alias("n"))
    bands = sizes.groupBy("band").agg(F.max(F.struct("n", "root")).alias("most"), F.sum("n").alias("n"))
    return bands.select("band", F.col("most.root").alias("top"), "n", (F.col("n") - F.col("most.n")).alias("rest")).where("rest > 0")


def pivot_pairs(members: DataFrame, bands: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of each text with a few texts of its band: those that meet the most texts.

    Copies of one text with different changes are more similar to it than to each other, and it meets all of them.
    """
    ranked = members.withColumn("h", F.xxhash64("at.key", F.lit(turn)))
    pivots = ranked.groupBy("band", F.pmod("h", F.lit(PIVOTS if turn else 1))).agg(F.max(F.struct("meets", "h", "at")).alias("pivot"))
    pivots = pivots.join(bands, "band", "left_semi").select("band", F.col("pivot.at").alias("b"))
    return members.select("band", F.col("at").alias("a")).join(pivots, "band")


def blocks(members: DataFrame, bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of the comparison of all texts that share a band, dealt to blocks (band, i, j).

    The first side are the texts outside the band's largest class, the second are all its texts.
    """
    number = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = lambda n: F.pmod(F.xxhash64("at.key"), number(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), number(n) - 1))
    held = members.join(bands, "band")
    rest = held.where("root <> top").select("band", own("rest").alias("i"), each("n").alias("j"), F.col("at").alias("a"))
    others = held.select("band", each("rest").alias("i"), own("n").alias("j"), F.col("at").alias("b"), (F.col("root") == F.col("top")).alias("in_top"))
    return rest, others


def all_pairs(members: DataFrame, bands: DataFrame) -> DataFrame:
    """Pairs (a, b) of all texts that share a band, but for those that are both in its largest class."""
    rest, others = blocks(members, bands)
    once = F.col("in_top") | (F.col("a.key") < F.col("b.key"))
    return rest.join(others, (rest.band == others.band) & (rest.i == others.i) & (rest.j == others.j) & once & (F.col("a.root") != F.col("b.root")))


def similar_pairs(members: DataFrame, bands: DataFrame, texts: DataFrame, sampler: Broadcast, similarity: float) -> DataFrame:
    """The pairs of ``all_pairs`` that are similar: a, a_row, b, b_row. Each block is compared as a whole."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [side.combine_chunks() for side in (left, right)]
        found = [np.zeros(0, np.int64)] * 2
        if len(left) and len(right):
            likely = sampler.value.similarities(*(side["text"].combine_chunks() for side in sides)) >= similarity - 1e-9
            found = np.nonzero(likely)
        a, b = (side.select(["key", "row", "root"]).take(pa.array(rows)) for side, rows in zip(sides, found))
        pairs = pa.table({"a": a["key"], "a_row": a["row"], "b": b["key"], "b_row": b["row"]})
        return pairs.filter(pc.not_equal(a["root"], b["root"]))

    sides = [side.select("band", "i", "j", f"{at}.key", f"{at}.row", f"{at}.root").join(texts, "row") for side, at in zip(blocks(members, bands), "ab")]
    first, second = (side.toDF(*side.columns).groupBy("band", "i", "j") for side in sides)  # columns of their own for each side
    return first.cogroup(second).applyInArrow(compare, "a binary, a_row long, b binary, b_row long")


def texts_of(spark: SparkSession, docs: DataFrame, rows: DataFrame) -> DataFrame:
    """(row, text) of these rows, and of a few others: left out where they are read, so that only texts to compare are moved."""
    wanted = hash_filter(spark, rows.select(F.xxhash64("row").alias("row")), "row")

    @F.arrow_udf("boolean")
    def held(hashes: pa.Array) -> pa.Array:
        return pa.array(in_filter(wanted, hashes.to_numpy()))

    return docs.select("row", "text").where(held(F.xxhash64("row")))


def row_classes(spark: SparkSession, docs: DataFrame, similarity: float, work: str) -> DataFrame:
    """The class of every row of a written table (row, doc_id, text): row, doc_id, class_id, class_rows, kept.

    ``row`` tells all rows apart, also those without an id or with the same one; kept is the row that stands for its
    class: the one with the least doc_id, rows without an id coming last.

    Texts of fewer than five words have one shingle of all their words. Texts without words, and null texts, are
    each a class of their own. Rows that repeat a text, whatever its case and punctuation, share a class.
    """
    bound_batches(spark)
    sampler = spark.sparkContext.broadcast(Sampler(document_frequencies(docs)))
    sketches = written(spark, docs.select("row", "doc_id", sketch_column(sampler).alias("s")).select("row", "doc_id", "s.*"), f"{work}/sketches")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    texts = sketches.where("key IS NOT NULL").groupBy("key").agg(F.min(own).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    texts = written(spark, texts, f"{work}/different")
    met = texts.select(F.explode(F.slice("bands", 1, BANDS)).alias("band")).groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    met = written(spark, met, f"{work}/met")
    crowded = hash_filter(spark, met, "band")

    @F.arrow_udf("array<bigint>")
    def shared(bands: pa.Array) -> pa.Array:
        values = bands.flatten().to_numpy().reshape(-1, BANDS + CHECKS)[:, :BANDS]
        held = in_filter(crowded, values)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(held.sum(1))]), pa.int32()), pa.array(values[held]))

    # only texts that share a band go on, with the bands they share and how many texts they meet there
    held = texts.select("key", "first.row", F.slice("bands", BANDS + 1, CHECKS).alias("draws"), shared("bands").alias("bands"))
    open_ = held.select("key", F.explode("bands").alias("band")).join(met, "band").groupBy("key").agg(F.sum("texts").alias("meets"))
    suspects = written(spark, held.join(open_, "key"), f"{work}/suspects")
    classes, before = None, math.inf
    for turn in count():
        rooted = suspects.withColumn("root", F.col("key")) if classes is None else suspects.join(classes, "key", "left").withColumn("root", F.coalesce("root", "key"))
        looked_at = F.col("bands") if turn else F.slice("bands", 1, FIRST_BANDS)
        members = rooted.select(F.explode(looked_at).alias("band"), "root", "meets", F.struct("key", "row", "root", "draws").alias("at"))
        bands = written(spark, open_bands(members), f"{work}/bands-{turn}")
        size = bands.agg(F.sum("n").alias("texts"), F.sum(F.col("n") * F.col("rest")).alias("pairs")).first()
        if turn and not size.texts:
            break
        # a few texts a band are enough only as long as they join large classes; what they leave is compared in full
        complete = turn > 0 and (size.pairs <= PIVOTS * size.texts or size.pairs > before / 2)
        before = size.pairs if turn else math.inf
        pairs = all_pairs(members, bands.where(F.col("n") <= CROWD)) if complete else pivot_pairs(members, bands, turn)
        pairs = pairs.where((F.col("a.root") != F.col("b.root")) & agreeing(F.col("a.draws"), F.col("b.draws"), similarity))
        pairs = pairs.select(F.col("a.key").alias("a"), F.col("a.row").alias("a_row"), F.col("b.key").alias("b"), F.col("b.row").alias("b_row"))
        crowds = bands.where(F.col("n") > CROWD)
        if complete and not crowds.isEmpty():
            crowded_rows = members.join(crowds, "band", "left_semi").select("at.row")
            pairs = pairs.unionAll(similar_pairs(members, crowds, texts_of(spark, docs, crowded_rows), sampler, similarity))
        pairs = written(spark, pairs.distinct(), f"{work}/pairs-{turn}")
        sources = texts_of(spark, docs, pairs.select(F.explode(F.array("a_row", "b_row")).alias("row")))
        sides = [sources.select(F.col("row").alias(f"{s}_row"), F.col("text").alias(f"{s}_text")) for s in "ab"]
        compared = pairs.join(sides[0], "a_row").join(sides[1], "b_row").select("a", "b", similarity_column(sampler, "a_text", "b_text").alias("similarity"))
        found = written(spark, compared.where(F.col("similarity") >= similarity).select("a", "b"), f"{work}/links-{turn}")
        if not found.isEmpty():
            links = found if classes is None else found.unionAll(classes.toDF("a", "b"))
            classes = link_classes(spark, links, f"{work}/classes-{turn}")
        if complete:
            break
    keyed = texts.select("key", "first", "copies")
    keyed = keyed.withColumn("root", F.col("key")) if classes is None else keyed.join(classes, "key", "left").withColumn("root", F.coalesce("root", "key"))
    named = keyed.join(keyed.groupBy("root").agg(F.min("first").alias("least"), F.sum("copies").alias("class_rows")), "root").select("key", "least", "class_rows")
    return sketches.select("row", "doc_id", "key").join(named, "key", "left").select(
        "row", "doc_id", F.coalesce("least.doc_id", "doc_id").alias("class_id"), F.coalesce("class_rows", F.lit(1)).alias("class_rows"), F.coalesce("least.row", "row").alias("kept")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document row: doc_id, class_id (the least doc_id of its class), class_rows."""
    work = new_work_dir(spark, "neardup")
    rows = written(spark, docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), f"{work}/rows")
    return row_classes(spark, rows, similarity, work).select("doc_id", "class_id", "class_rows")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class, columns unchanged: the one with the least doc_id; rows without an id come last."""
    work = new_work_dir(spark, "neardup")
    rows = written(spark, docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), f"{work}/rows")
    kept = row_classes(spark, rows.select("row", "doc.doc_id", "doc.text"), similarity, work).where("row = kept").select("row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document of the corpus."""
    return near_duplicates(spark, spark.read.parquet(f"{root}/documents.parquet"))
