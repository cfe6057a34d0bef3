"""Which tokens of one tokenizer stand for which tokens of another, over whole texts and the whole corpus.

Two tokenizations of a text share some of their token ends. Between these, tokens form groups that cover the same
bytes. Groups are found by merging the two rising lists of ends. The merge is divided as a path through the grid of both
lists: a binary search on each of many evenly spaced diagonals finds where the path crosses it, so that the pieces between
them need equal work and don't depend on each other. All pieces advance together, one step of each at a time. Each
counts the groups that end in it, and adding up these counts stitches groups that go over a border.

How many texts link two ids is counted by Spark. The most frequent links reach all tasks as a table whose size is
bounded by their share of all links; the others are joined through a shuffle, in which no link is then frequent.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.bpe import PIECES, byte_letters, read_vocabulary
from lakeops.llm.neardup import written
from lakeops.llm.wordhash import text_slices
from lakeops.session import new_work_dir

#: Steps of the merge between two diagonals.
PIECE_STEPS = 32
#: A link is frequent if it has more than one in so many of all links; there can't be more frequent links than that.
FREQUENT = 1_000_000
ROW = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def crossings(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many entries of ``a`` are among the first d of both sorted lists merged, for each diagonal d; ties take ``a`` first."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        more = searching & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(searching & ~more, middle, high)
    return low


def shared_groups(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The group of each entry of two strictly rising lists that end alike; an entry in both lists ends a group."""
    missing = -(len(a) + len(b)) % steps  # entries beyond all others make all pieces equally long
    padded = np.append(a, a[-1:].max(initial=0) + 1 + np.arange(missing))
    diagonals = np.arange(0, len(padded) + len(b) + 1, steps)
    bounds = crossings(padded, b, diagonals)
    i, j = bounds[:-1].copy(), (diagonals - bounds)[:-1].copy()
    last = np.iinfo(np.int64).max
    ends_a, ends_b = np.concatenate([padded, [last, -1]]), np.append(b, last)  # the entry before the first is the last one
    in_a, in_b, ended = np.zeros(len(padded), np.int64), np.zeros(len(b), np.int64), np.zeros(len(i), np.int64)
    for _ in range(steps):
        end_b = ends_b[j]
        first = ends_a[i] <= end_b
        in_a[i[first]], in_b[j[~first]] = ended[first], ended[~first]
        ended += ~first & (ends_a[i - 1] == end_b)
        i += first
        j += ~first
    before = np.cumsum(ended) - ended  # groups that ended in earlier pieces
    in_a += np.repeat(before, np.diff(bounds))
    in_b += np.repeat(before, np.diff(diagonals - bounds))
    return in_a[: len(a)], in_b


class Vocabulary(NamedTuple):
    """The bytes of each token, as their number and as text to join, by id."""

    spelling: list[bytes]
    sizes: np.ndarray

    @classmethod
    def of(cls, spelling: dict[int, bytes]) -> Vocabulary:
        tokens = [spelling.get(i, b"") for i in range(max(spelling) + 1)]
        return cls(tokens, np.array(list(map(len, tokens)), np.int64))


class Tokenizers:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B), both with the bytes that their tokens stand for."""

    def __init__(self, vocabulary: str, model: bytes):
        letters, known = byte_letters(), json.loads(vocabulary)
        added = {t["id"] for t in known["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in known["model"]["vocab"].items() if i not in added}
        self.bytes_bpe = tiktoken.Encoding("bytes", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a = Vocabulary.of({i: token for token, i in ranks.items()})
        spell = lambda i: bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i) else self.pieces.id_to_piece(i).replace("\u2581", " ").encode()
        self.b = Vocabulary.of({i: spell(i) for i in range(self.pieces.get_piece_size())})
        # an id followed by a comma within a group, or by what ends its side of the group
        self.written = [np.array([f"{i}{end}" for i in range(len(side.sizes)) for end in (",", stop)], object) for side, stop in ((self.a, "|"), (self.b, ";"))]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and of B over all texts, and how many each text has; none where a side doesn't give back the text."""
        ids, counts = ([], []), np.zeros((2, len(texts)), np.int64)
        for at, (text, theirs) in enumerate(zip(texts, self.pieces.encode([t or "" for t in texts], num_threads=1))):
            if not text:
                continue
            whole = " " + text
            own, expected = self.bytes_bpe.encode_ordinary(whole), whole.encode()
            if b"".join(map(self.b.spelling.__getitem__, theirs)) == expected == b"".join(map(self.a.spelling.__getitem__, own)):
                ids[0].append(np.array(own, np.int64))
                ids[1].append(np.array(theirs, np.int64))
                counts[:, at] = len(own), len(theirs)
        joined = [np.concatenate(side) if side else np.zeros(0, np.int64) for side in ids]
        return joined[0], joined[1], counts[0], counts[1]


@lru_cache(maxsize=2)
def tokenizers(vocabulary: str, model: bytes) -> Tokenizers:
    """One pair of tokenizers per Python worker."""
    return Tokenizers(vocabulary, model)


def runs_of(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each occurs."""
    order = np.argsort(keys, kind="stable") if times is not None else None
    ordered = np.sort(keys) if order is None else keys[order]
    first = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] - 1))
    if order is None:
        return ordered[first], np.diff(np.append(first, len(ordered)))
    return ordered[first], np.add.reduceat(times[order], first) if len(first) else times


def linked_pairs(ids_a: np.ndarray, ids_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, texts: np.ndarray, sizes: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different linked id pairs: text, pair (id of A times B's size, plus id of B) and the number of links.

    Repeated tokens of a group are counted before its ids are paired. ``texts`` gives each group's text.
    """
    (keys_a, times_a), (keys_b, times_b) = runs_of(in_a * sizes[0] + ids_a), runs_of(in_b * sizes[1] + ids_b)
    groups_a, groups_b = keys_a // sizes[0], keys_b // sizes[1]
    starts = np.searchsorted(groups_b, np.arange(len(texts) + 1))
    partners = np.diff(starts)[groups_a]
    left = np.repeat(np.arange(len(keys_a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + starts[groups_a[left]]
    space = sizes[0] * sizes[1]
    pairs, links = runs_of(texts[groups_a[left]] * space + keys_a[left] % sizes[0] * sizes[1] + keys_b[right] % sizes[1], times_a[left] * times_b[right])
    return pairs // space, pairs % space, links


def align(known: Tokenizers, texts: pa.Array) -> dict[str, list | np.ndarray | pa.Array]:
    """Counts, groups and linked id pairs of each text, as columns."""
    n = len(texts)
    ids_a, ids_b, n_a, n_b = known.encode(texts.to_pylist())
    in_a, in_b = shared_groups(np.cumsum(known.a.sizes[ids_a]), np.cumsum(known.b.sizes[ids_b]))
    last_a, last_b = (np.append(np.diff(x), 1)[: len(x)] > 0 for x in (in_a, in_b))
    first = np.append(np.zeros(1, np.int64), np.flatnonzero(last_a) + 1)[: last_a.sum()]  # each group's first token of A
    owners = np.repeat(np.arange(n), n_a)[first]
    links = np.bincount(in_a, minlength=len(first)) * np.bincount(in_b, minlength=len(first))

    # tokens are written group by group, those of A before those of B
    spelled = np.empty(len(ids_a) + len(ids_b), object)
    earlier_b = np.concatenate([[0], np.cumsum(np.bincount(in_b, minlength=len(first)))])
    spelled[np.arange(len(ids_a)) + earlier_b[in_a]] = known.written[0][2 * ids_a + last_a]
    earlier_a = np.cumsum(np.bincount(in_a, minlength=len(first)))
    spelled[np.arange(len(ids_b)) + (earlier_a[in_b] if len(ids_b) else 0)] = known.written[1][2 * ids_b + last_b]
    ends, spelled = np.cumsum(n_a + n_b), spelled.tolist()
    digests = [hashlib.sha256("".join(spelled[e - k : e])[:-1].encode()).hexdigest() if k else "" for e, k in zip(ends, n_a + n_b)]

    text, pairs, times = linked_pairs(ids_a, ids_b, in_a, in_b, owners, (len(known.a.sizes), len(known.b.sizes)))
    offsets = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(owners, minlength=n),
        "n_links": np.bincount(owners, links, minlength=n).astype(np.int64), "groups_sha256": digests,
        "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs)), "times": pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
    }


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """(pair, texts, best): in how many texts each id pair is linked, and whether no pair of the same id of A is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts"))
    counts = counts.withColumn("id_a", F.expr(f"pair div {size_b}"))
    highest = counts.groupBy("id_a").agg(F.max("texts").alias("highest"))  # one row for each id of the vocabulary at most
    return counts.join(F.broadcast(highest), "id_a").select("pair", "texts", (F.col("texts") == F.col("highest")).alias("best"))


def align_tokenizers(spark: SparkSession, docs: DataFrame, vocabulary_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """How two tokenizers' tokens correspond in every text (doc_id, text), judged by the whole corpus.

    A is a byte-level BPE vocabulary and reads a space before the text; B is a SentencePiece model, which adds that space
    itself. By default both are files of the folder that TOKENIZER_DIR names. Returns for each row: doc_id, n_a, n_b
    (tokens), n_groups, n_links (pairs of tokens in one group), n_best (links whose id pair is linked in as many texts as
    any with the same id of A), count_sum (over links, the number of texts that link the id pair) and groups_sha256 (of
    all groups written out: ``a1,a2|b1;a3|b2,b3``).

    Null and empty texts, and those that a tokenizer doesn't give back exactly, have no tokens: zeros and an empty digest.
    Rows that repeat an id or a text are texts of their own; other columns are ignored.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    vocabulary, work = read_vocabulary(vocabulary_path), new_work_dir(spark, "alignment")
    shared, size_b = spark.sparkContext.broadcast((vocabulary, model)), sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers(*shared.value)
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                own = {name: batch[name][a:b] for name in ("row", "doc_id")}
                yield pa.RecordBatch.from_pydict(own | align(known, batch["text"][a:b]))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    aligned = written(spark, rows.mapInArrow(emit, ROW), f"{work}/aligned")
    counts = written(spark, link_counts(aligned, size_b), f"{work}/counts")
    total = counts.agg(F.sum("texts")).first()[0] or 0
    frequent = F.col("texts") * F.lit(FREQUENT) > F.lit(total)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), "link.times")
    common = F.broadcast(counts.where(frequent))
    judged = links.join(common, "pair").unionByName(links.join(common, "pair", "left_anti").join(counts.where(~frequent), "pair"))
    sums = judged.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"
    )


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of both tokenizers set side by side for every document of the corpus."""
    return align_tokenizers(spark, spark.read.parquet(f"{root}/documents.parquet"))
