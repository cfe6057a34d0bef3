"""Toxic spans by a linear-chain conditional random field over the words of each sentence.

Training labels say only whether a document is toxic, so tokens are labelled first: a word is offending in a toxic
document if it, or words that begin like it, occur almost only in toxic documents. The field is then trained on
those tokens. A document's score follows from the highest marginal of any of its words, by a line that sets the labelled
documents apart; words with a marginal above one half make the offending spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.quality import calibrate, held_out, labelled_texts
from lakeops.llm.wordhash import distinct, hash_spans, rolling_sums, runs, text_bytes, text_slices

BUCKETS = 1 << 18
#: Labelled rows of each kind to learn from, and the most words that such a text may have.
SAMPLE_ROWS = 3000
SAMPLE_WORDS = 2000
THRESHOLD = 0.3
#: Longer sentences are tagged like all others, but not learnt from.
LONGEST_LEARNT = 128
#: A word is evidence if this share of the sample texts that have it is toxic, and they are too many to be so by chance.
LEAST_SHARE = 0.95
PREFIX_BYTES = 4

_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass(frozen=True)
class Sentences:
    """Words in order: the text each belongs to, its features, and the chains that sentences form."""

    owners: np.ndarray
    words: np.ndarray  # two rows of buckets: the word and its beginning
    chains: np.ndarray  # first word of each chain, then the number of words

    @property
    def features(self) -> np.ndarray:
        """One row of buckets a word: the word, its beginning, the word before and after."""
        word, begin = self.words.astype(np.int64)
        before, after = np.zeros_like(word), np.zeros_like(word)
        before[1:], after[:-1] = (word[:-1] + 7) % BUCKETS, (word[1:] + 13) % BUCKETS
        before[self.chains[:-1]] = 2
        after[self.chains[1:] - 1] = 3
        return np.stack([word, begin, before, after], 1)


@dataclass(frozen=True)
class Places:
    """Where the words of a slice of texts start and end, in characters of their own text."""

    starts: np.ndarray
    ends: np.ndarray


def read_sentences(texts: pa.Array) -> tuple[Sentences, Places]:
    data, offsets = text_bytes(texts)
    data = _FOLDED[data]
    starts, ends = runs(_IN_WORD[data])
    sums = rolling_sums(data)
    bucket = lambda ends, kind: ((hash_spans(sums, starts, ends) + np.uint64(kind)) % np.uint64(BUCKETS)).astype(np.int32)
    words = np.stack([bucket(ends, 0), bucket(np.minimum(ends, starts + PREFIX_BYTES), 1)])
    breaks = np.concatenate([[0], np.cumsum(_ENDS[data])])[starts]
    chains = np.append(np.flatnonzero(np.diff(breaks, prepend=-1) != 0), len(starts))
    owners = np.searchsorted(offsets, starts, "right") - 1
    characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])  # before each byte
    before = characters[offsets[owners]]
    return Sentences(owners, words, chains), Places(characters[starts] - before, characters[ends] - before)


@dataclass(frozen=True)
class ToxicSpans:
    """A two-tag field: a weight for every feature bucket towards the offending tag, and the odds of each tag change."""

    weights: np.ndarray
    change: np.ndarray  # exp of the 2 x 2 transition weights
    bias: float
    slope: float = 1.0  # from the log odds of a document's most offending word to its own
    offset: float = 0.0

    def marginals(self, emission: np.ndarray, chains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability that each word is offending, with the forward and backward odds, by forward-backward sums.

        With two tags, the odds of the second against the first are all that a word passes on. Chains advance
        together, the longest first, so that each step works on the chains that are still going.
        """
        lengths = np.diff(chains)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = chains[:-1][order], lengths[order]
        odds, (stay, enter), (leave, remain) = np.exp(np.clip(emission, -30, 30)), self.change[0], self.change[1]
        forward, backward = odds.copy(), np.ones_like(odds)
        longest = int(lengths[0]) if len(lengths) else 0
        going = np.searchsorted(-lengths, -np.arange(longest + 1), "right")  # chains of at least so many words
        for step in range(1, longest):
            at = first[: going[step + 1]] + step
            forward[at] *= (enter + remain * forward[at - 1]) / (stay + leave * forward[at - 1])
        for step in range(longest - 1, 0, -1):
            at = first[: going[step + 1]] + step
            ahead = odds[at] * backward[at]
            backward[at - 1] = (leave + remain * ahead) / (stay + enter * ahead)
        both = forward * backward
        return both / (1 + both), forward, backward

    def emission(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(1) + self.bias

    def document_odds(self, words: Sentences, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of the most offending word of each text (minus infinity without words), and every word's marginal."""
        likely = self.marginals(self.emission(words.features), words.chains)[0]
        highest = np.zeros(texts)
        np.maximum.at(highest, words.owners, likely)
        with np.errstate(divide="ignore"):
            return np.log(highest) - np.log(np.maximum(1 - highest, 1e-12)), likely

    def tag(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        """The score of each text (0 without words) and its offending spans in characters."""
        words, places = read_sentences(texts)
        odds, likely = self.document_odds(words, len(texts))
        scores = np.where(np.isneginf(odds), 0.0, 1 / (1 + np.exp(-np.clip(self.slope * np.maximum(odds, -99) + self.offset, -30, 30))))
        spans = [[] for _ in range(len(texts))]
        marked = np.flatnonzero(likely >= 0.5)
        new = (np.diff(marked, prepend=-2) != 1) | (np.diff(words.owners[marked], prepend=-1) != 0)  # adjoining words are one span
        first, last = marked[new], marked[np.append(new[1:], True)[: len(marked)]]
        for text, start, end in zip(words.owners[first].tolist(), places.starts[first].tolist(), places.ends[last].tolist()):
            spans[text].append({"start": start, "end": end})
        return scores, spans


def label_tokens(words: Sentences, toxic: np.ndarray) -> np.ndarray:
    """Which words of the toxic texts are offending: they or their beginnings are found almost only in toxic texts."""
    marked = np.zeros(len(words.owners), bool)
    for buckets in words.words:
        cells = distinct(words.owners * BUCKETS + buckets)
        bad = np.bincount(cells[toxic[cells // BUCKETS]] % BUCKETS, minlength=BUCKETS)
        total = np.bincount(cells % BUCKETS, minlength=BUCKETS)
        by_chance = np.count_nonzero(total) * toxic.mean() ** bad  # how many words would be in toxic texts only
        marked |= ((by_chance < 1) & (bad >= LEAST_SHARE * total))[buckets]
    return marked & toxic[words.owners]


def train(words: Sentences, tags: np.ndarray, turns: int = 80, decay: float = 1e-6) -> ToxicSpans:
    """Maximum likelihood by adaptive gradient steps over all chains that hold an offending word and as many others."""
    sizes = np.diff(words.chains)
    short = sizes <= LONGEST_LEARNT
    holds = (np.add.reduceat(tags, words.chains[:-1]) > 0) & short
    others = np.flatnonzero(~holds & short)
    holds[others[:: max(1, len(others) // max(3 * holds.sum(), 1000))]] = True
    keep = np.repeat(holds, sizes)
    features, tags = words.features[keep], tags[keep].astype(float)
    chains = np.concatenate([[0], np.cumsum(sizes[holds])])
    inner = np.ones(len(tags), bool)
    inner[chains[:-1]] = False
    inner = np.flatnonzero(inner)
    weights, change, bias = np.zeros(BUCKETS), np.zeros((2, 2)), -3.0
    seen, seen_change, seen_bias = np.full(BUCKETS, 1e-6), np.full((2, 2), 1e-6), 1e-6
    told = np.array([[np.sum((tags[inner - 1] == i) & (tags[inner] == j)) for j in (0, 1)] for i in (0, 1)])
    for _ in range(turns):
        field = ToxicSpans(weights, np.exp(change), bias)
        emission = field.emission(features)
        likely, forward, backward = field.marginals(emission, chains)
        missed = tags - likely
        slope = np.bincount(features.ravel(), np.repeat(missed, features.shape[1]), minlength=BUCKETS) - decay * len(tags) * weights
        ahead = np.exp(np.clip(emission, -30, 30))[inner] * backward[inner]
        joint = np.array([[np.ones_like(ahead), ahead], [forward[inner - 1], forward[inner - 1] * ahead]]) * field.change[:, :, None]
        slope_change = told - (joint / joint.sum((0, 1))).sum(2) - change
        seen, seen_change, seen_bias = seen + slope**2, seen_change + slope_change**2, seen_bias + missed.sum() ** 2
        weights = weights + 0.5 * slope / np.sqrt(seen)
        change = change + 0.2 * slope_change / np.sqrt(seen_change)
        bias += 0.2 * missed.sum() / np.sqrt(seen_bias)
    return ToxicSpans(weights, np.exp(change), bias)


def fit_toxicity(labelled: DataFrame) -> ToxicSpans:
    """Fit on rows (text, label 0 or 1), which all reach the driver: as a few bytes for each word, not as text.

    Texts of more than SAMPLE_WORDS words are left out. Without a toxic row nothing is offending.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                known, _ = read_sentences(batch["text"][a:b])
                counts = np.bincount(known.owners, minlength=b - a)
                begins = np.zeros(len(known.owners), np.int32)
                begins[known.chains[:-1]] = 1
                packed = np.stack([*known.words, begins], 1)
                texts = [packed[end - n : end].tobytes() for n, end in zip(counts, np.cumsum(counts))]
                part = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), batch["label"][a:b].cast(pa.int32())], ["words", "label"])
                yield part.filter(pa.array((counts > 0) & (counts <= SAMPLE_WORDS)))

    sample = labelled.select("text", "label").mapInArrow(read, "words binary, label int").orderBy("label", "words").toArrow()
    texts, toxic = sample["words"].to_pylist(), sample["label"].to_numpy() > 0
    if toxic.any():
        packed = np.frombuffer(b"".join(texts), np.int32).reshape(-1, 3)
        owners = np.repeat(np.arange(len(texts)), [len(t) // 12 for t in texts])
        words = Sentences(owners, packed[:, :2].T, np.append(np.flatnonzero(packed[:, 2]), len(packed)))
        tags = label_tokens(words, toxic)
        if tags.any():
            field = train(words, tags)
            odds = np.clip(field.document_odds(words, len(texts))[0], -30, 30)
            return replace(field, **dict(zip(("slope", "offset"), calibrate(odds, np.where(toxic, 1.0, -1.0)))))
    return ToxicSpans(np.zeros(BUCKETS), np.ones((2, 2)), -10.0)


def toxicity_scores(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted (1 from THRESHOLD on), spans (start and end characters).

    Null and empty texts score 0 and have no spans.
    """
    known = labels.where(~held_out(4, 2))
    sample = [labelled_texts(docs, known.where(F.col("toxic") == x), "toxic", SAMPLE_ROWS) for x in (0, 1)]
    shared = spark.sparkContext.broadcast(fit_toxicity(sample[0].unionAll(sample[1])))

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int>>>")
    def tag(texts: pa.Array) -> pa.Array:
        scores, spans = [np.zeros(0)], []
        for a, b in text_slices(texts):
            part, found = shared.value.tag(texts[a:b])
            scores.append(part)
            spans += found
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, kind)], ["score", "spans"])

    tagged = docs.select("doc_id", held_out(4, 2).alias("held_out"), tag(F.col("text")).alias("t"))
    return tagged.select("doc_id", "held_out", "t.score", (F.col("t.score") >= THRESHOLD).cast("int").alias("predicted"), "t.spans")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document of the corpus, learnt from its labels."""
    return toxicity_scores(spark, spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
