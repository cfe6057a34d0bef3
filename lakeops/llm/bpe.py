"""Byte-level byte-pair encoding and decoding of a text column, exact to the vocabulary's merge rules.

Merging pairs by rank gives every prefix of a piece one encoding, so one token ends it. The encoder walks
the piece once: a suffix automaton over the vocabulary names the tokens that end at each position, and the
only one that may follow the last token of the prefix before it is the last token here. Whether two tokens
may stand side by side is decided by undoing their merges. Following the stored tokens backwards emits the
ids. Pieces repeat a lot, so each task keeps a bounded table of encoded pieces.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.wordhash import bound_batches

#: How the byte-level vocabulary splits text into pieces that are encoded on their own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Each table holds so many results, and none for longer text than this.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 64
RESULT = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"


#: White space followed by a space or line feed: a piece may then hold several of them.
UNEVEN_SPACES = [a + b for a in filter(str.isspace, map(chr, range(0x3001))) for b in " \n"]
BEFORE_SPACES = re.compile(r"(?<=\S)(?=\s)")


class Remembered(dict):
    """Results of a function of one argument, forgotten all at once when there are too many."""

    def __init__(self, compute: Callable, most: int = REMEMBERED):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self.compute(key)
        if len(key) <= LONGEST_REMEMBERED:
            self[key] = value
        return value


def byte_letters() -> dict[str, int]:
    """The letter by which vocabulary files write each byte: itself if printable, else the next one from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Exact encoder and decoder for one vocabulary."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        ids = {spell(token): i for token, i in model["model"]["vocab"].items()}
        self.added = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.spelling = {i: token for token, i in ids.items()} | {i: t.encode() for t, i in self.added.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made_at: dict[int, int] = {}
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = (ids[spell(x)] for x in (merge.split(" ") if isinstance(merge, str) else merge))
            whole = ids[self.spelling[left] + self.spelling[right]]
            self.rank[left, right] = rank
            if whole not in self.parts:
                self.parts[whole], self.made_at[whole] = (left, right), rank
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if len(token) == 1 or i in self.parts:
                self.automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.compatible = Remembered(lambda pair: self.may_follow(*pair))
        self.pieces = Remembered(self.encode_piece)
        self.chunks = Remembered(lambda chunk: self.encode_chunk(chunk if chunk[:1] == "\n" else " " + chunk), REMEMBERED // 2)

    def forget(self) -> None:
        """Empty the tables of results, which a worker would otherwise hold while it does other work."""
        for table in (self.compatible, self.pieces, self.chunks):
            table.clear()

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the encoding of the two tokens' joined text is those two tokens.

        It isn't if, at some moment while both are being built from their parts, the parts that touch could
        merge with each other before the merge that takes one of them away. Walk those moments backwards.
        """
        ends = float("inf")  # the merge that ends the moment looked at
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and rank < ends:
                return False
            left_at, right_at = self.made_at.get(left, -1), self.made_at.get(right, -1)
            if left_at < 0 and right_at < 0:
                return True
            if left_at > right_at:  # equal merges run from left to right, so of two equal tokens the right one is undone first
                ends, left = left_at, self.parts[left][1]
            else:
                # until the right token is made, a merge of the same rank across the border would come first
                ends, right = right_at + 1, self.parts[right][0]

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece by the last token of each of its prefixes."""
        text = piece.encode().decode("latin-1")
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        compatible = self.compatible
        for end, match in self.automaton.iter(text):
            if last[end + 1] is None:
                before = end + 1 - match[1]
                if not before or last[before] is not None and compatible[last[before][0], match[0]]:
                    last[end + 1] = match
        ids, at = [], len(text)
        while at:
            token, size = last[at]
            ids.append(token)
            at -= size
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of text that no piece of the surrounding text reaches into."""
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(chunk)))

    def encode_plain(self, text: str) -> bytes:
        """Ids of text without added tokens, cut before each single space or line feed, where pieces always end."""
        if any(map(text.__contains__, UNEVEN_SPACES)):
            return b"".join(map(self.encode_chunk, BEFORE_SPACES.split(text)))
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.encode_chunk(first) + b"".join(map(self.chunks.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, 4 bytes each; added tokens written out in the text become their own ids."""
        if not any(token in text for token in self.added):
            return self.encode_plain(text)
        return b"".join(
            struct.pack("<I", self.added[part]) if part in self.added else self.encode_plain(part)
            for part in self.marks.split(text)
        )

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.spelling.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder per vocabulary and Python worker."""
    return Encoder(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer's JSON text; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_column(spark: SparkSession, vocabulary: str, text: str = "text", ids: bool = False):
    """A struct column: token count and SHA-256 of the ids and of the text decoded from them; with ``ids``, the ids too.

    A null text counts as empty. The vocabulary (a few megabytes) reaches each executor once, as a broadcast.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    result = RESULT[:-1] + ", ids: array<int>>" if ids else RESULT

    def encode(tokens: Encoder, texts: pa.Array) -> pa.Array:
        found: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []} | ({"ids": []} if ids else {})
        for value in texts:
            packed = tokens.encode(value.as_py() or "")
            found["n_tokens"].append(len(packed) // 4)
            found["ids_sha256"].append(hashlib.sha256(packed).hexdigest())
            found["decoded_sha256"].append(hashlib.sha256(tokens.decode(packed).encode()).hexdigest())
            if ids:
                found["ids"].append(np.frombuffer(packed, "<u4").astype(np.int32))
        kinds = {"n_tokens": pa.int64(), "ids": pa.list_(pa.int32())}
        return pa.StructArray.from_arrays([pa.array(v, kinds.get(k, pa.string())) for k, v in found.items()], list(found))

    @F.arrow_udf(result)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = encoder(shared.value)
        for texts in batches:
            yield encode(tokens, texts)
        tokens.forget()

    return encoded(F.col(text))


def encode_documents(spark: SparkSession, docs: DataFrame, vocabulary_path: str | None = None, ids: bool = False) -> DataFrame:
    """Token counts and digests of every document: doc_id, n_tokens, ids_sha256, decoded_sha256 (and ids, if asked for).

    Repeated rows and repeated ids are encoded row by row; other columns are ignored.
    """
    column = encode_column(spark, read_vocabulary(vocabulary_path), ids=ids)
    return docs.select("doc_id", column.alias("encoded")).select("doc_id", "encoded.*")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Byte-pair encoding of every document of the corpus, with the round trip back to text."""
    return encode_documents(spark, spark.read.parquet(f"{root}/documents.parquet"))
