"""Tokenizer alignment against brute force over made-up texts with odd rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from lakeops.llm import alignment


def brute_force(texts):
    """Groups and links of each text, token by token, with the public libraries."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = alignment.byte_letters()
    spell_a = lambda i: bytes(letters[c] for c in first.id_to_token(i))
    spell_b = lambda i: bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        whole = (" " + (text or "")).encode()
        if b"".join(map(spell_a, a)) != whole or b"".join(map(spell_b, b)) != whole:
            found.append((0, 0, []))
            continue
        ends = [np.cumsum([len(spell(i)) for i in ids]).tolist() for spell, ids in ((spell_a, a), (spell_b, b))]
        groups, before = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append(tuple([i for i, end in zip(ids, side) if before < end <= cut] for ids, side in zip((a, b), ends)))
            before = cut
        found.append((len(a), len(b), groups))
    links = [Counter((i, j) for a, b in groups for i in a for j in b) for _, _, groups in found]
    counts = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    rows = []
    for (n_a, n_b, groups), own in zip(found, links):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        best = sum(n for pair, n in own.items() if counts[pair] == highest[pair[0]])
        total = sum(n * counts[pair] for pair, n in own.items())
        rows.append((n_a, n_b, len(groups), sum(own.values()), best, total, hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return rows


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 20])
def test_alignment_matches_brute_force(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    rng = random.Random(3)
    parts = ["the ", "token", "izers ", "don't ", "  ", "\n\n", "é", "漢字", "😀", "1234567", "====", "<|endoftext|>", "<s>", "x▁y", " ", "\t", "Zorblatt "]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(1, 60)))) for i in range(80)]
    rows += [(None, "no id"), (500, None), (501, ""), (502, "twice"), (502, "twice"), (503, " "), (504, "long " * 5000), (505, "▁"), (506, "\x00\x01")]
    found = sorted(map(tuple, alignment.align_tokenizers(spark, texts(rows)).collect()), key=str)
    assert found == sorted(((i, *row) for (i, _), row in zip(rows, brute_force([t for _, t in rows]))), key=str)


def test_alignment_of_an_empty_table(spark, texts):
    assert alignment.align_tokenizers(spark, texts([])).collect() == []


@pytest.mark.parametrize("steps", [1, 2, 7, 32])
def test_groups_of_rising_lists(steps):
    rng = random.Random(steps)
    for _ in range(200):
        end = rng.randint(1, 80)
        a, b = (np.array(sorted({end, *(rng.randint(1, end) for _ in range(rng.randint(0, 40)))})) for _ in "ab")
        cuts = np.array(sorted(set(a.tolist()) & set(b.tolist())))
        groups = alignment.shared_groups(a, b, steps)
        assert [g.tolist() for g in groups] == [np.searchsorted(cuts, x).tolist() for x in (a, b)]
