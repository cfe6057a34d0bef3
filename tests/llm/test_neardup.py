"""Near-duplicate search in large groups of alike texts, on made-up words."""

import numpy as np
import pyarrow as pa

from lakeops.llm import neardup


def variants(n: int, changes: int, seed: int = 3) -> list[str]:
    """Texts of 120 words that differ from a common one in a few places."""
    rng, base = np.random.default_rng(seed), [f"w{i}" for i in range(120)]
    texts = []
    for i in range(n):
        words = list(base)
        for place in rng.integers(0, len(words), changes):
            words[place] = f"x{rng.integers(0, 40)}"
        texts.append(" ".join(words))
    return texts


def test_similarities_of_a_block_equal_those_of_its_pairs():
    texts = variants(12, 4) + ["", None, "a b", "again " * 30, "again " * 20 + "and more of it"]
    sampler = neardup.Sampler(np.random.default_rng(1).integers(0, 50, neardup.BUCKETS + 1))
    left, right = pa.array(texts), pa.array(texts[::-1])
    pairs = [(i, j) for i in range(len(left)) for j in range(len(right))]
    each = sampler.similarity(*(side.take(pa.array(at)) for side, at in zip((left, right), zip(*pairs))))
    assert np.allclose(sampler.similarities(left, right).ravel(), each, atol=1e-12)


def test_shingles_of_a_single_text_are_left_out_of_the_table():
    shared = np.zeros((2, 3))
    left = np.array([0, 0, 1, 1]), np.array([7, 5, 5, 9], np.uint64)  # 5 is in both texts, 7 and 9 in one each
    right = np.array([0, 1, 1, 2]), np.array([7, 7, 5, 8], np.uint64), np.array([2.0, 2.0, 3.0, 4.0])
    assert neardup.add_single(shared, left, right).tolist() == [5]
    assert shared.tolist() == [[2, 2, 0], [0, 0, 0]]


def test_large_bands_are_compared_without_a_row_for_each_pair(spark, monkeypatch):
    """Texts that are mostly too different from each other: blocks return the similar pairs only, and all of them."""
    monkeypatch.setattr(neardup, "BLOCK", 7)
    texts = variants(15, 1) + variants(15, 3)
    sampler = neardup.Sampler(np.ones(neardup.BUCKETS + 1, np.int64))
    keys = [bytes([i]) for i in range(len(texts))]
    rows = [(1, keys[max(i, 9)], (keys[i], i, keys[max(i, 9)])) for i in range(len(texts))]  # the first ten are one class
    members = spark.createDataFrame(rows, "band long, root binary, at struct<key: binary, row: long, root: binary>")
    bands = spark.createDataFrame([(1, keys[9], 30, 20)], "band long, top binary, n long, rest long")
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    found = neardup.similar_pairs(members, bands, docs, spark.sparkContext.broadcast(sampler), 0.8).collect()
    alike = sampler.similarities(pa.array(texts), pa.array(texts)) >= 0.8
    expected = {(i, j) for i in range(30) for j in range(i) if alike[i, j] and i > 9}
    assert 0 < len(expected) < 200 and {(max(r.a_row, r.b_row), min(r.a_row, r.b_row)) for r in found} == expected
