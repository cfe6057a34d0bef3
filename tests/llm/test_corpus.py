"""Corpus operators against brute force, exact round trips and held-out rows, on small made-up texts with odd rows."""

import io
import os
import random
import re
import struct
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeops.llm import archive, bpe, decontaminate, linededup, neardup, privacy, quality, rules, toxicity, urlrules

ODD = [(None, "no id here at all"), (900, None), (901, ""), (902, " \n\t "), (903, "word " * 3000), (904, "one"), (904, "one"), (905, "é漢 😀 \u00a0 x\n\n\n y")]
OPERATORS = {
    "encoding": lambda spark, docs, labels: bpe.encode_documents(spark, docs),
    "decontamination": lambda spark, docs, labels: decontaminate.find_items(spark, docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "near duplicates": lambda spark, docs, labels: neardup.near_duplicates(spark, docs),
    "quality": lambda spark, docs, labels: quality.quality_scores(spark, docs, labels),
    "toxicity": lambda spark, docs, labels: toxicity.toxicity_scores(spark, docs, labels),
    "rules": lambda spark, docs, labels: rules.judge_texts(spark, docs),
    "personal data": lambda spark, docs, labels: privacy.find_personal_data(spark, docs),
    "lines": lambda spark, docs, labels: linededup.without_repeated_lines(spark, docs),
    "archive": lambda spark, docs, labels: archive.read_records(archive.locate_records(archive.archive_pages(spark, as_pages(docs)))),
    "URL rules": lambda spark, docs, labels: urlrules.judge_urls(as_pages(docs), urlrules.mine_rules(as_pages(docs).select("url", F.lit(True).alias("bad")))),
}


def as_pages(docs):
    return docs.select(F.col("doc_id").alias("page_id"), F.concat(F.lit("http://"), "text").alias("url"), F.col("text").alias("html"), "score", F.col("key").alias("row"))


def words(rng, n):
    return [rng.choice(["the", "of", "and", *(f"w{i}" for i in range(400))]) for _ in range(n)]


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_odd_and_empty_tables(spark, texts, name, rows):
    labels = spark.createDataFrame([(903, 1, 0), (904, 0, 1), (905, None, None)] if rows else [], "doc_id long, quality int, toxic int")
    found = OPERATORS[name](spark, texts(rows), labels).collect()
    if name != "decontamination":
        assert len(found) == len(rows)


def test_encoding_matches_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, own = tokenizers.Tokenizer.from_file(path), bpe.Encoder(bpe.read_vocabulary(path))
    rng = random.Random(5)
    parts = ["a", "the", " ", "  ", "\n", "é", "漢", "'s", "12", "_", "==", "\u3000", "<|endoftext|>", "ing", "\x85", "!!"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        packed = own.encode(text)
        assert [int.from_bytes(packed[i : i + 4], "little") for i in range(0, len(packed), 4)] == known.encode(text, add_special_tokens=False).ids
        assert own.decode(packed) == text


def test_short_items_are_found_in_long_documents(spark, texts):
    rng = random.Random(1)
    items = [words(rng, n) for n in (12, 30, 55)]
    docs = [(i, " ".join(words(rng, 4000) + items[i % 3] + words(rng, 4000))) for i in range(6)] + [(9, " ".join(words(rng, 500)))]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(spark, texts(docs), benchmark).collect()}
    assert found == {(i, i % 3) for i in range(6)}
    assert [r.doc_id for r in decontaminate.without_items(spark, texts(docs), benchmark).collect()] == [9]


def test_near_copies_share_a_class(spark, texts):
    rng = random.Random(2)
    docs, expected = [], {}
    for group in range(12):
        base = words(rng, 300)
        for copy in range(4):
            changed = list(base)
            for _ in range(copy):
                changed[rng.randrange(300)] = f"new{rng.random()}"
            docs.append((group * 10 + copy, " ".join(changed)))
            expected[group * 10 + copy] = group * 10
    found = {r.doc_id: r.class_id for r in neardup.near_duplicates(spark, texts(docs)).collect()}
    assert found == expected
    assert sorted(r.doc_id for r in neardup.without_near_duplicates(spark, texts(docs)).collect()) == sorted(set(expected.values()))


def test_near_copies_in_a_crowd_of_alike_texts(spark, texts):
    rng = random.Random(9)
    shared, docs = words(rng, 300), []
    for i in range(400):  # any two are similar to 0.77, and every tenth has a partner similar to 0.83
        own = [f"own{i}x{k}" for k in range(7)]
        docs.append((i, " ".join(shared + own)))
        if i % 10 == 0:
            docs.append((1000 + i, " ".join(shared + own[:2] + [f"new{i}x{k}" for k in range(5)])))
    found = {r.doc_id: r.class_id for r in neardup.near_duplicates(spark, texts(docs)).collect()}
    assert found == {i: i % 1000 for i, _ in docs}


def test_shingle_weights_do_not_fade_as_the_corpus_grows():
    rng, weights = np.random.default_rng(4), []
    for texts in (10_000, 10_000_000):
        found = rng.poisson(texts * 500 / neardup.BUCKETS, neardup.BUCKETS + 1)  # 500 rare shingles in each text
        found[7] += texts // 4
        found[-1] = texts
        idf = neardup.Sampler(found).idf
        weights.append((idf[7], np.median(idf)))
        assert weights[-1][1] > 3 * weights[-1][0]
    assert np.allclose(*weights, rtol=0.02)


def test_one_row_of_each_class_is_kept(spark, texts):
    rng = random.Random(12)
    a, b, c = (" ".join(words(rng, 50)) for _ in range(3))
    docs = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (2, None), (None, "")]
    kept = neardup.without_near_duplicates(spark, texts(docs)).collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([(1, a), (None, b), (2, c), (2, None), (None, "")], key=str)


def test_repeated_lines_match_brute_force(spark, texts):
    rng = random.Random(3)
    pool = [words(rng, rng.randint(3, 60)) for _ in range(40)]
    docs = []
    for i in range(60):
        lines = [list(rng.choice(pool)) for _ in range(4)]
        for line in lines:
            if rng.random() < 0.5:
                line[rng.randrange(len(line))] = f"new{rng.randrange(50)}"
        docs.append((i, "\n".join(map(" ".join, lines))))
    seen, expected = [], {}
    for i, text in docs:
        kept = []
        for line in text.split("\n"):
            parts = line.split()
            own = {tuple(parts[k : k + 5]) for k in range(max(1, len(parts) - 4))}
            if not any(len(own & s) >= 0.8 * len(own | s) for s in seen):
                kept.append(line)
            seen.append(own)
        expected[i] = "\n".join(kept)
    assert {r.doc_id: r.text for r in linededup.without_repeated_lines(spark, texts(docs)).collect()} == expected


def test_short_lines_go_when_they_repeat(spark, texts):
    docs = [(1, "Home\n\nRead more\nRead more now"), (2, "home!\n\n--\nread more\nRead less"), (3, "--\nHome")]
    found = {r.doc_id: r.text for r in linededup.without_repeated_lines(spark, texts(docs)).collect()}
    assert found == {1: docs[0][1], 2: "\n--\nRead less", 3: "--"}


def test_classifiers_on_held_out_rows(spark, texts):
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(600):
        text = words(rng, 60)
        bad, rude = i % 4 == 0, i % 3 == 0
        if rude:
            text[rng.randrange(60)] = rng.choice(["rudeword", "rudest"])  # made up for the test
        docs.append((i, " ".join(w + "***" * bad for w in text)))
        labels.append((i, int(not bad), int(rude)))
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for scores, label in ((quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        held = scores(spark, texts(docs), labels).where("held_out").join(labels, "doc_id")
        assert held.where(F.col("predicted") == F.col(label)).count() >= 0.95 * held.count()


def test_rule_counts_match_brute_force(spark, texts):
    rng = random.Random(6)
    docs = [(i, "".join(rng.choice(["a ", "b ", "c\n", "#", "\t", "É. ", "\n\n"]) for _ in range(rng.randint(0, 60)))) for i in range(200)]
    for row in rules.judge_texts(spark, texts(docs)).collect():
        text = dict(docs)[row.doc_id]
        parts = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(parts[i : i + 5]) for i in range(len(parts) - 4)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (len(parts), sum(map(len, parts)), text.count("#"), len(lines) - len(set(lines)), len(repeated))


def test_long_texts_without_common_words_are_rejected(spark, texts):
    rng = random.Random(7)
    prose = lambda common: " ".join(rng.choice(common) if rng.random() < 0.16 else f"w{rng.randrange(9999)}" for _ in range(400))
    docs = [(i, prose(rules.COMMON_WORDS["en"])) for i in range(40)] + [(100, prose(["menu"])), (101, prose(["der", "und", "ist"]))]
    assert {r.doc_id for r in rules.judge_texts(spark, texts(docs)).where("kept").collect()} == set(range(40))


def test_a_lone_text_of_a_language_is_not_its_own_reference(spark):
    rng = random.Random(13)
    prose = lambda: " ".join(rng.choice(rules.COMMON_WORDS["en"]) if rng.random() < 0.16 else f"w{rng.randrange(9999)}" for _ in range(400))
    docs = [(i, prose(), "en") for i in range(40)]
    docs += [(100, " ".join(rng.choice("#$|*") * 9 + str(i) for i in range(300)), "xx"), (101, " ".join(f"q{rng.randrange(9999)}" for _ in range(400)), "yy")]
    kept = rules.judge_texts(spark, spark.createDataFrame(docs, "doc_id long, text string, lang string")).where("kept").collect()
    assert {r.doc_id for r in kept} == {*range(40), 101}


def test_archive_round_trip(spark):
    pages = spark.createDataFrame([(3, "http://a/\r\nx", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (5, "http://c", ""), (4, "u", "x" * 100_000)], "page_id long, url string, html string")
    found = {r.record_id.rsplit(":", 1)[0]: r for r in archive.read_records(archive.locate_records(archive.archive_pages(spark, pages))).collect()}
    assert {k: (r.record_type, r.refers_to and r.refers_to.rsplit(":", 1)[0], r.payload_bytes) for k, r in found.items()} == {
        "urn:page:1": ("response", None, 9), "urn:page:3": ("revisit", "urn:page:1", 9), "urn:page:2": ("response", None, 0),
        "urn:page:5": ("revisit", "urn:page:2", 0), "urn:page:4": ("response", None, 100_000),
    }
    assert found["urn:page:3"].payload_digest == archive.payload_digest("<p>é</p>".encode())


def test_archive_keeps_the_payloads_of_rows_that_share_an_id(spark):
    pages = [(1, "a"), (5, "a"), (5, "b"), (5, "b"), (None, "a"), (None, "c"), (None, "c")]
    table = spark.createDataFrame([(i, "http://u", text) for i, text in pages], "page_id long, url string, html string")
    found = archive.read_records(archive.locate_records(archive.archive_pages(spark, table))).select(
        archive.page_number("record_id").alias("id"), "payload_digest", "record_type", archive.page_number("refers_to").alias("refers_to")
    )
    digest = {text: archive.payload_digest(text.encode()) for text in "abc"}
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, digest["a"], "response", None), (5, digest["a"], "revisit", 1), (None, digest["a"], "revisit", 1),
        (5, digest["b"], "response", None), (5, digest["b"], "revisit", 5), (None, digest["c"], "response", None), (None, digest["c"], "revisit", None),
    ], key=str)


def test_packages_of_other_programs_and_with_64_bit_directories():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_STORED) as package:
        package.writestr("a.txt", b"first")
        package.writestr("b.txt", b"second")
        package.comment = b"a comment"
    members = archive.read_directory(packed, packed.getbuffer().nbytes)
    assert [packed.getvalue()[at : at + n] for at, n in (archive.stored_range(packed, members[name]) for name in ("a.txt", "b.txt"))] == [b"first", b"second"]
    # the same member once more, listed in a directory whose sizes and places are all 64 bits wide
    local, name = struct.pack("<4s5HIIIHH", b"PK\x03\x04", 45, 0, 0, 0, 0, 0, 5, 5, 5, 0) + b"c.txt" + b"third", b"c.txt"
    wide = struct.pack("<HHQQQ", 1, 24, 5, 5, 0)
    entry = struct.pack("<4s6HIIIHHHHHII", b"PK\x01\x02", 45, 45, 0, 0, 0, 0, 0, 0xFFFFFFFF, 0xFFFFFFFF, 5, len(wide), 0, 0, 0, 0, 0xFFFFFFFF) + name + wide
    end64 = struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, len(entry), len(local))
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, len(local) + len(entry), 1)
    end = struct.pack("<4s4HIIH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    data = local + entry + end64 + locator + end
    members = archive.read_directory(io.BytesIO(data), len(data))
    at, n = archive.stored_range(io.BytesIO(data), members["c.txt"])
    assert data[at : at + n] == b"third"


def test_terms_that_disclose_an_address(spark, texts):
    rng = random.Random(8)  # names and addresses are made up for the test
    docs = [(i, "\n".join(" ".join(words(rng, 12)) for _ in range(5))) for i in range(100)]
    docs += [(200 + i, f"{' '.join(words(rng, 4))} Zorblatt wrote from zb@mail.example on w{i}") for i in range(6)]
    found = {r.doc_id: r.spans for r in privacy.find_personal_data(spark, texts(docs)).collect()}
    for i, text in docs:
        terms = {text[s.start : s.end] for s in found[i] if s.kind == "term"}
        assert ("Zorblatt" in terms) == (i >= 200)
    assert privacy.personal_spans("ip 1.2.3.256 10.0.0.1, card 4111 1111 1111 1111, +1 (234) 555-0100") == [("ip", 13, 21), ("card", 28, 47), ("phone", 49, 66)]


def test_a_name_beside_an_address_seen_once(spark, texts):
    rng = random.Random(11)  # the name and the address are made up for the test
    docs = [(i, "\n".join(" ".join(words(rng, 12)) for _ in range(5))) for i in range(200)] + [(900, "the Zorblatt of zb@mail.example")]
    (row,) = privacy.find_personal_data(spark, texts(docs)).where("doc_id = 900").collect()
    assert [(s.kind, s.start, s.end) for s in row.spans] == [("email", 16, 31), ("term", 4, 12)]


def test_copied_lines_disclose_as_much_as_single_ones(spark, texts):
    rng = random.Random(10)  # names and addresses are made up for the test
    docs = [(i, "\n".join(" ".join(words(rng, 12)) for _ in range(5))) for i in range(100)]
    docs += [(200 + i, f"Zorblatt wrote from zb@mail.example on w{i % 4}") for i in range(200)]
    found = privacy.find_personal_data(spark, texts(docs)).where("doc_id >= 200").collect()
    assert all("term" in {s.kind for s in r.spans if s.start == 0} for r in found)


def test_words_beside_many_addresses_on_a_line(spark, texts):
    line = " ".join(f"name{i} n{i}@mail.example" for i in range(10_000))  # names and addresses are made up for the test
    found = privacy.contexts("x\n" + line + "\ny", privacy.personal_spans("x\n" + line + "\ny"))
    assert [(len(c["entities"]), [w["term"] for w in c["words"]]) for c in found] == [(10_000, [f"name{i}" for i in range(10_000)])]
    rows = privacy.find_personal_data(spark, texts([(1, line), *((i, f"line {i}") for i in range(2, 50))])).collect()
    assert sorted(len(r.spans) for r in rows)[-1] == 20_000


def test_redaction():
    text = "Zorb of zb@mail.example, é 10.0.0.1"  # made up for the test
    spans = [{"kind": kind, "start": start, "end": end} for kind, start, end in [*privacy.personal_spans(text), ("term", 0, 4)]]
    assert privacy.redact(pa.array([text, None]), pa.array([spans, None])).to_pylist() == [" of <email>, é <ip>", None]


def test_url_rules(spark):
    labelled = spark.createDataFrame([(f"http://bad.site/{i}", True) for i in range(60)] + [(f"http://good.site/{i}", False) for i in range(60)], "url string, bad boolean")
    mined = urlrules.mine_rules(labelled)
    assert [r.tokens for r in mined.collect()] == [["host:bad.site"]]
    pages = spark.createDataFrame(list(enumerate(["HTTP://X.Example.NET/en/a", "http://q.net/", "http://q.net", "a://org/fr/?x", "http://www.bad.site/z", None, "plain"])), "page_id long, url string")
    judged = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urlrules.judge_urls(pages, mined).collect()}
    assert judged == {
        0: ("x.example.net", "/en/a", "example.net/en/", "allow"), 1: ("q.net", "/", "net/", "block"), 2: ("q.net", "", None, "allow"),
        3: ("org", "/fr/", "org/fr/", "allow"), 4: ("www.bad.site", "/z", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
    }


def test_pages_that_share_an_id_are_judged_by_their_own_urls(spark):
    labelled = spark.createDataFrame([(f"http://{'bad' if i % 2 else 'good'}.site/{i}", i % 2 == 1) for i in range(120)], "url string, bad boolean")
    pages = [(1, "http://bad.site/a"), (1, "http://good.site/a"), (None, "http://bad.site/b"), (None, "http://good.site/b"), (2, "http://bad.site/a")]
    judged = urlrules.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), urlrules.mine_rules(labelled))
    assert sorted(((r.page_id, r.host, r.verdict) for r in judged.collect()), key=str) == sorted(
        [(i, url.split("/")[2], "block" if "bad" in url else "allow") for i, url in pages], key=str
    )


def test_url_rules_need_no_more_pages_where_there_are_more(spark):
    good = spark.range(20_000).selectExpr("concat('http://h', id % 50, '.site/', id) AS url", "false AS bad")
    bad = spark.range(35).selectExpr("concat('http://', if(id < 30, 'bad', 'h1'), '.site/', id) AS url", "true AS bad")
    assert [(r.tokens, r.confidence, r.pages) for r in urlrules.mine_rules(good.unionAll(bad)).collect()] == [(["host:bad.site"], 1.0, 30)]
