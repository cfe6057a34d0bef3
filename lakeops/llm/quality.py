"""Text quality classifier: a linear hinge-loss model over n-gram indicators scaled by naive Bayes ratios.

Indicators are word n-grams and n-grams of word shapes ("Ab", "A!", "a*", "again" for a word that repeats the
one before it), hashed into a fixed number of buckets. Each is scaled by the log ratio of its shares in the two
classes, and the model is fitted on the scaled indicators by dual coordinate descent. Both learn from bounded samples
of labelled rows, which are chosen among the labels alone, so that no other text is moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.wordhash import Tokens, bound_batches, distinct, hash_runs, hash_words, mix, text_bytes, text_slices

BUCKETS = 1 << 18
#: Labelled rows that the class ratios are counted over, and those of them that the linear model is fitted on.
RATIO_ROWS = 40_000
SAMPLE_ROWS = 6000
THRESHOLD = 0.3
_AGAIN = np.uint64(0xA5A5A5A5A5A5A5A5)

#: Byte classes of a shape: upper case, lower case (with all non-ASCII letters), digit, each punctuation mark, 0 for space.
_SHAPE = np.array(
    [0 if b <= 32 or b == 127 else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else ord("a") if chr(b).isalpha() else b for b in range(128)]
    + [ord("a")] * 128,
    np.uint8,
)


def hash_shapes(texts: pa.Array) -> Tokens:
    """Hashed shape of every space-separated word; a word equal to the one before it has a shape of its own."""
    data, offsets = text_bytes(texts)
    shape = _SHAPE[data]
    words, starts = hash_runs(data, shape > 0)
    turns = np.flatnonzero(np.diff(shape, prepend=np.uint8(0)))
    shapes, _ = hash_runs(shape[turns], shape[turns] > 0)
    offsets = np.searchsorted(starts, offsets)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[offsets[:-1][offsets[:-1] < len(words)]] = False
    return Tokens(np.where(again, _AGAIN, shapes), offsets)


def indicators(texts: pa.Array) -> Tokens:
    """The distinct n-gram buckets of each text: one and two words, one to three shapes."""
    keys, n = [], len(texts)
    for tokens, longest, kind in ((hash_words(texts), 2, 1), (hash_shapes(texts), 3, 2)):
        owners, rolled = tokens.owners, np.full(len(tokens.hashes), kind, np.uint64)
        for size in range(1, longest + 1):
            if len(owners) < size:
                break
            rolled = mix(rolled[: len(owners) - size + 1] * np.uint64(31) + tokens.hashes[size - 1 :])
            inside = owners[: len(rolled)] == owners[size - 1 :]
            keys.append(owners[: len(rolled)][inside] * BUCKETS + (rolled[inside] % np.uint64(BUCKETS)).astype(np.int64))
    found = distinct(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
    return Tokens(found % BUCKETS, np.searchsorted(found, np.arange(n + 1) * BUCKETS))


@dataclass(frozen=True)
class QualityModel:
    """Weight and scale of every bucket, and the line from margins to log odds."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    offset: float

    def margins(self, found: Tokens) -> np.ndarray:
        """Signed distance per text: scaled indicators have length one, so long texts score like short ones."""
        sums = lambda values: np.diff(np.concatenate([[0.0], np.cumsum(values[found.hashes])])[found.offsets])
        return sums(self.weights * self.ratios) / np.sqrt(np.maximum(sums(self.ratios**2), 1e-12)) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Likelihood of label 1 per text, between 0 and 1."""
        parts = [self.margins(indicators(texts[a:b])) for a, b in text_slices(texts)]
        margins = np.concatenate(parts) if parts else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


def class_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many texts of label 0 and of label 1 each bucket occurs, over all rows given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False).astype(bool)
            for a, b in text_slices(batch["text"]):
                found = indicators(batch["text"][a:b])
                positive = labels[a:b][found.owners]
                totals += [np.bincount(found.hashes[keep], minlength=BUCKETS) for keep in (~positive, positive)]
        seen = np.flatnonzero(totals.sum(0))
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n0": totals[0][seen], "n1": totals[1][seen]})

    counted = labelled.mapInArrow(count, "bucket long, n0 long, n1 long").groupBy("bucket").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    rows, totals = counted.toPandas(), np.zeros((2, BUCKETS))  # one row per bucket at most
    totals[0][rows.bucket], totals[1][rows.bucket] = rows.n0, rows.n1
    return totals[0], totals[1]


def descend(found: Tokens, ratios: np.ndarray, lengths: np.ndarray, rows: np.ndarray, labels: np.ndarray, cost: float = 1.0, passes: int = 10) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss: solve for one row's multiplier at a time, exactly, in random order."""
    weights, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(labels))
    order = np.random.default_rng(7)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(rows):
            at = found.hashes[found.offsets[i] : found.offsets[i + 1]]
            values = ratios[at] / lengths[i]
            gradient = labels[i] * (weights[at] @ values + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), cost)  # a row and its constant have squared length 2
            if new != alpha[i]:
                step = (new - alpha[i]) * labels[i]
                weights[at] += step * values
                bias += step
                moved, alpha[i] = max(moved, abs(new - alpha[i])), new
        if moved < 1e-3:
            break
    return weights, bias


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log odds by Newton steps, with targets kept off 0 and 1 so that separable rows converge."""
    positive = labels > 0
    targets = np.where(positive, (positive.sum() + 1) / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    inputs, fit = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        slope = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        fit -= np.linalg.solve(slope, inputs.T @ (p - targets) + 1e-3 * (fit - [1.0, 0.0]))
    return float(max(fit[0], 0.0)), float(fit[1])


def fit_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on rows (doc_id, text, label 0 or 1); rows without a label are left out.

    The ratios count every row given; the linear model sees ``sample_rows`` of them, chosen by a hash of the id. One in
    five of those sets the line from margins to scores. With one class or none, the score is its share.
    """
    labelled = labelled.where("label IS NOT NULL")
    negative, positive = class_counts(labelled.select("text", "label"))
    ratios = np.log((positive + 1) / (positive + 1).sum()) - np.log((negative + 1) / (negative + 1).sum())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                found = indicators(batch["text"][a:b])
                lists = pa.ListArray.from_arrays(pa.array(found.offsets, pa.int32()), pa.array(found.hashes, pa.int32()))
                yield pa.RecordBatch.from_arrays([lists, batch["label"][a:b].cast(pa.int32()), batch["at"][a:b]], ["found", "label", "at"])

    chosen = labelled.select("text", "label", F.xxhash64("doc_id").alias("at"))
    sample = chosen.mapInArrow(features, "found array<int>, label int, at long").orderBy("at", "label", "found").limit(sample_rows).toArrow().combine_chunks()
    labels = np.where(sample["label"].to_numpy() > 0, 1.0, -1.0)
    if len(set(labels)) < 2:
        share = (np.sum(labels > 0) + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0, float(np.log(share / (1 - share))))
    lists = sample["found"].combine_chunks()
    found = Tokens(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]))
    sums = lambda values: np.diff(np.concatenate([[0.0], np.cumsum(values[found.hashes])])[found.offsets])
    lengths = np.sqrt(np.maximum(sums(ratios**2), 1e-12))
    later = np.arange(len(labels)) % 5 == 0
    if len(set(labels[later])) < 2 or len(set(labels[~later])) < 2:
        later[:] = True
    weights, bias = descend(found, ratios, lengths, np.flatnonzero(~later) if not later.all() else np.arange(len(labels)), labels)
    margins = sums(weights * ratios) / lengths + bias
    return QualityModel(weights, ratios, bias, *calibrate(margins[later], labels[later]))


def score_column(spark: SparkSession, model, text: str = "text"):
    """A double column with the model's score of each text; null and empty texts get the score of a text without words."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)  # a few arrays of BUCKETS numbers

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts), pa.float64())

    return score(F.col(text))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of documents that have this label: those of ``rows`` labels, chosen by a hash of the id.

    The chosen ids go to where the documents are read, so no text is shuffled. Labels without an id or a value are
    left out.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id IS NOT NULL AND label IS NOT NULL")
    return docs.select("doc_id", "text").join(F.broadcast(known.orderBy(F.xxhash64("doc_id"), "label").limit(rows)), "doc_id")


def held_out(modulus: int, remainder: int):
    """Whether a document is kept out of learning, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def quality_scores(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted (1 from a score of THRESHOLD on).

    Null and empty texts get the score of a text without words. Rows that repeat an id are scored one by one.
    """
    model = fit_quality(labelled_texts(docs, labels.where(~held_out(5, 0)), "quality", RATIO_ROWS))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), score_column(spark, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def good_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, columns unchanged, that score THRESHOLD or more."""
    model = fit_quality(labelled_texts(docs, labels.where(~held_out(5, 0)), "quality", RATIO_ROWS))
    return docs.where(score_column(spark, model) >= THRESHOLD)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of the corpus, learnt from its labels."""
    return quality_scores(spark, spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
