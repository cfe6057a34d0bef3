"""Personal data in texts: what patterns find, and the terms around it that give it away.

Removing an address isn't enough if the words beside it name its owner wherever they stand together. Following
information theory, a term discloses a protected entity by their pointwise mutual information: how much likelier the
entity becomes where the term is. A term is sanitised beside an entity if it discloses most of the information that
the entity itself carries. Most entities stand in one or two lines only, so how likely an entity is beside a term is
estimated with one more line added, in which it is as likely as anywhere. Lines are the contexts that are counted; equal lines count once.
"""

from __future__ import annotations

import bisect
import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.hashfilter import hash_filter, in_filter
from lakeops.llm.neardup import weigh, written
from lakeops.llm.wordhash import hash_spans, hash_words, rolling_sums, text_bytes, text_slices
from lakeops.session import new_work_dir

KINDS = ("email", "ip", "card", "phone")
#: A term is sanitised if it discloses this share of an entity's information.
DISCLOSURE = 0.8

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
_DIGITS = re.compile("[0-9]")

SPAN = "struct<kind: string, start: int, end: int>"
CONTEXT = "struct<line: bigint, entities: array<string>, words: array<struct<term: string, start: int, end: int>>>"
SCANNED = f"struct<spans: array<{SPAN}>, base_sha256: string, contexts: array<{CONTEXT}>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long runs of letters cost nothing."""
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of addresses and numbers, by kind and then place; positions are in characters."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    if not _DIGITS.search(text):
        return found
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in match.groups()):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_DIGITS.findall(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def contexts(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Each line with entities, once: a hash of the line, its entities and its other words."""
    found, at, ordered = [], 0, sorted(spans, key=lambda s: s[1:])
    while at < len(ordered):
        first, last = text.rfind("\n", 0, ordered[at][1]) + 1, text.find("\n", ordered[at][1])
        line = text[first : last if last >= 0 else len(text)]
        own = ordered[at : bisect.bisect_left(ordered, first + len(line), at, key=lambda s: s[1])]
        words, passed, covered = [], 0, 0
        for word in _WORD.finditer(line):
            start, end = first + word.start(), first + word.end()
            while passed < len(own) and own[passed][1] < end:
                covered = max(covered, own[passed][2])
                passed += 1
            if start >= covered:
                words.append({"term": word[0].lower(), "start": start, "end": end})
        number = int.from_bytes(hashlib.blake2b(line.encode(), digest_size=8).digest(), "little", signed=True)
        found.append({"line": number, "entities": [f"{kind}:{text[a:b].lower()}" for kind, a, b in own], "words": words})
        at += len(own)
    return found


def spell(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan(texts: pa.Array) -> pa.Array:
    """Pattern spans, their digest and their contexts for each text."""
    rows = []
    for value in texts:
        text = value.as_py() or ""
        spans = personal_spans(text)
        rows.append({
            "spans": [dict(zip(("kind", "start", "end"), s)) for s in spans],
            "base_sha256": hashlib.sha256(spell(spans).encode()).hexdigest(), "contexts": contexts(text, spans),
        })
    words = pa.list_(pa.struct([("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array(rows, pa.struct([
        ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
        ("base_sha256", pa.string()), ("contexts", pa.list_(pa.struct([("line", pa.int64()), ("entities", pa.list_(pa.string())), ("words", words)]))),
    ]))


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lines of all texts, and a hash of each."""
    lines = pc.list_flatten(pc.split_pattern(texts, "\n"))
    data, offsets = text_bytes(lines)
    return lines, hash_spans(rolling_sums(data), offsets[:-1], offsets[1:] - 1).view(np.int64)


def different_lines(docs: DataFrame) -> DataFrame:
    """(line, copies): the hash of each different line of all texts."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict({"line": split_lines(batch["text"][a:b])[1]})

    return docs.select("text").mapInArrow(emit, "line long").groupBy("line").agg(F.count("*").alias("copies"))


def term_hash(terms: pa.Array) -> pa.Array:
    words = hash_words(terms)
    return pa.array(words.hashes[words.offsets[:-1]].view(np.int64))


def line_counts(docs: DataFrame, wanted: Broadcast, repeated: Broadcast, again: bool) -> DataFrame:
    """(word, lines): in how many different lines each wanted word stands.

    Counts either the lines that occur once, where they are read, or with ``again`` those that may be repeated, which
    have to meet in a shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["text"]):
                lines, keys = split_lines(batch["text"][a:b])
                chosen = np.flatnonzero(in_filter(repeated, keys) == again)
                owners, words, _ = weigh(hash_words(lines.take(pa.array(chosen))))
                hit = in_filter(wanted, words)
                owners, words = owners[hit], words[hit].view(np.int64)
                if again:
                    yield pa.RecordBatch.from_pydict({"word": words, "n": keys[chosen[owners]]})
                else:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(words, return_counts=True)], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long")
    if again:
        return found.distinct().groupBy("word").agg(F.count("*").alias("lines"))
    return found.groupBy("word").agg(F.sum("n").alias("lines"))


def disclosing_terms(spark: SparkSession, docs: DataFrame, scanned: DataFrame, work: str, disclosure: float = DISCLOSURE) -> DataFrame:
    """(line, term) for the terms of a line that disclose one of its entities: their mutual information reaches a share of the entity's own.

    Entities that stand in the same lines are as likely beside every term, so they are judged as one group; a long list
    of addresses is then compared with its words once. Terms are counted in lines that occur once first. Most turn out
    too frequent already to disclose anything; only the others are looked for in repeated lines.
    """
    seen = scanned.select(F.explode("contexts").alias("c")).select("c.*")
    entities = seen.select("line", F.explode("entities").alias("entity")).distinct()
    groups = entities.groupBy("entity").agg(F.struct(F.count("*").alias("lines"), F.bit_xor(F.xxhash64("line")).alias("which")).alias("group"))
    groups = written(spark, entities.join(groups, "entity").select("line", "group").distinct(), f"{work}/groups")
    terms = written(spark, seen.select("line", F.explode("words.term").alias("term")).distinct(), f"{work}/line-terms")
    pairs = written(spark, groups.join(terms, "line").groupBy("group", "term").agg(F.count("*").alias("both")), f"{work}/pairs")
    if pairs.isEmpty():
        return terms
    every = written(spark, different_lines(docs), f"{work}/lines")
    lines, repeated = every.count(), hash_filter(spark, every.where("copies > 1"), "line")
    information = F.lit(math.log(lines)) - F.log("group.lines")
    mutual = F.log((F.col("both") * F.lit(float(lines)) / F.col("group.lines") + 1) / (F.greatest("lines", "both") + 1))
    disclosing = (information > 0) & (mutual >= disclosure * information)
    hashed = pairs.select("term").distinct().select("term", F.arrow_udf(term_hash, "long")(F.col("term")).alias("word"))
    single = hashed.join(line_counts(docs, hash_filter(spark, hashed, "word"), repeated, False), "word", "left").select("term", "word", F.coalesce("lines", F.lit(0)).alias("lines"))
    rare = written(spark, pairs.join(single, "term").where(disclosing), f"{work}/rare")
    more = line_counts(docs, hash_filter(spark, rare, "word"), repeated, True).withColumnRenamed("lines", "more")
    judged = rare.join(more, "word", "left").withColumn("lines", F.col("lines") + F.coalesce("more", F.lit(0))).where(disclosing)
    return groups.join(judged.select("group", "term"), "group").select("line", "term").distinct()


def find_personal_data(spark: SparkSession, docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Spans to sanitise in each document row: doc_id, spans (kind, start, end), base_sha256 of the pattern spans.

    Pattern spans come first, by kind and place, then the disclosing terms, of kind ``term``. Null texts count as
    empty. Rows that repeat an id are looked at one by one.
    """
    work = new_work_dir(spark, "privacy")
    scanned = written(spark, docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.arrow_udf(scan, SCANNED)(F.col("text")).alias("s")).select("row", "doc_id", "s.*"), f"{work}/scanned")
    found = written(spark, disclosing_terms(spark, docs, scanned, work, disclosure), f"{work}/terms")
    beside = scanned.select("row", F.explode("contexts").alias("c")).select("row", "c.line", F.explode("c.words").alias("w"))
    terms = beside.join(found, (beside.line == found.line) & (F.col("w.term") == found.term), "left_semi")
    terms = terms.groupBy("row").agg(F.sort_array(F.collect_set(F.struct(F.col("w.start").alias("start"), F.col("w.end").alias("end")))).alias("terms"))
    more = F.transform("terms", lambda t: F.struct(F.lit("term").alias("kind"), t.start.alias("start"), t.end.alias("end")))
    return scanned.join(terms, "row", "left").select("doc_id", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", more)).alias("spans"), "base_sha256")


def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts with each span generalised to its kind, like ``<email>``, and disclosing terms removed; null stays null."""
    clean = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        parts, at = [], 0
        for span in sorted(found or [], key=lambda s: (s["start"], -s["end"])) if text is not None else ():
            if span["start"] >= at:
                parts += [text[at : span["start"]], "" if span["kind"] == "term" else f"<{span['kind']}>"]
            at = max(at, span["end"])
        clean.append(None if text is None else "".join(parts) + text[at:])
    return pa.array(clean, pa.string())


def sanitise(text: str, spans: str) -> Column:
    """A text column with its spans (as ``find_personal_data`` gives them) generalised or removed."""
    return F.arrow_udf(redact, "string")(F.col(text), F.col(spans))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of the corpus: counts by kind, and all spans written as kind:start:end."""
    found = find_personal_data(spark, spark.read.parquet(f"{root}/documents.parquet"))
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind in KINDS]
    joined = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *counts, "base_sha256", joined.alias("spans"))
