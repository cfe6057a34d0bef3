"""Hashed words and word shingles of a text column, a whole Arrow batch at a time.

A word is a run of characters other than ASCII punctuation, white space and control characters, in lower
case. Words become 64-bit hashes that are equal on every machine, so that tasks can compare them through a
shuffle. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SHINGLE_WORDS = 5
SLICE_BYTES = 500_000
#: Spark's own limit on the bytes of an Arrow batch, and the one that suits whole texts.
_BATCH_LIMIT, _SPARKS_OWN, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", "4m"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Tokens(NamedTuple):
    """Hashes of all texts one after another; text i owns ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The text each hash belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; sorting is many times faster here than numpy's hash table."""
    ordered = np.sort(values)
    return ordered[np.diff(ordered, prepend=ordered[:1] - 1) != 0] if len(ordered) else ordered


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python in small batches, as both sides hold a whole one; a limit that the session sets itself stays."""
    if spark.conf.get(_BATCH_LIMIT) == _SPARKS_OWN:
        spark.conf.set(_BATCH_LIMIT, BATCH_BYTES)


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` of text each (one row at least), to bound working memory."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield start, stop
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, each ended by a line feed, and the offsets of the texts in them."""
    empty, end = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), empty), empty, end)
    _, offsets, data = ended.buffers()
    offsets = np.frombuffer(offsets, np.int64)[ended.offset : ended.offset + len(ended) + 1]
    if not len(ended):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``inside`` holds; the last entry must be outside."""
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    return edges[0::2], edges[1::2]


def rolling_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``hash_spans`` takes the hash of any span of these bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, len(data)), out=sums[1:])
    return sums


def hash_spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of bytes, equal for equal bytes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _power("down", _INVERSE, len(sums))[starts])


def hash_runs(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each run of bytes where ``inside`` holds."""
    starts, ends = runs(inside)
    return hash_spans(rolling_sums(data), starts, ends), starts


def hash_words(texts: pa.Array) -> Tokens:
    """Hashes of the words of each text, in text order."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    hashes, starts = hash_runs(data, _IN_WORD[data])
    return Tokens(hashes, np.searchsorted(starts, offsets))


def hash_shingles(words: Tokens, n: int = SHINGLE_WORDS) -> Tokens:
    """Hashes of every ``n`` consecutive words; a text of fewer words (but not none) has one shingle of them all."""
    counts = words.counts
    rolled = _fold([words.hashes[j : len(words.hashes) - n + 1 + j] for j in range(n)]) if len(words.hashes) >= n else words.hashes[:0]
    owners = words.owners
    whole = rolled[owners[: len(rolled)] == owners[n - 1 :][: len(rolled)]]
    offsets = np.concatenate([[0], np.cumsum(np.maximum(counts - n + 1, 0))])
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        own = [_fold(list(words.hashes[words.offsets[i] : words.offsets[i + 1]].reshape(-1, 1)))[0] for i in short]
        whole = np.insert(whole, offsets[short], np.array(own, np.uint64))
        offsets = offsets + np.concatenate([[0], np.cumsum((counts > 0) & (counts < n))])
    return Tokens(whole, offsets)


def _fold(parts: list[np.ndarray]) -> np.ndarray:
    total = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        total = total * _BASE + part
    return mix(total)
