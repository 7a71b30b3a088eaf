"""Aligned tokens compared with whole texts encoded one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from pressoir.llm import token_links

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ends(tokens: list[bytes]) -> list[int]:
    return np.cumsum([len(t) for t in tokens]).tolist()


def aligned(texts: list) -> list[tuple]:
    """The expected row of each text, from both tokenizers' ids of the whole text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters = token_links._bytes_of_letters()
    assert decoders.ByteLevel().decode([c for c, b in letters.items() if b < 128]) == "".join(chr(b) for b in letters.values() if b < 128)
    groups = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        in_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        in_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else
                second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups.append([])
        if text and b"".join(in_a) == b"".join(in_b) == (" " + text).encode():
            i = j = 0
            after_a, after_b = ({end: n + 1 for n, end in enumerate(ends(t))} for t in (in_a, in_b))
            for end in sorted(after_a.keys() & after_b.keys()):
                to_a, to_b = after_a[end], after_b[end]
                groups[-1].append((a[i:to_a], b[j:to_b]))
                i, j = to_a, to_b
    count = Counter((x[-1], y[-1]) for g in groups for x, y in g)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    out = []
    for g in groups:
        links = [(x[-1], y[-1]) for x, y in g]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        out.append((sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(g), sum(count[p] == best[p[1]] for p in links),
                    sum(count[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if g else ""))
    return out


def odd_texts() -> list:
    """Short texts of white space of all kinds, letters with marks, names of special tokens, and more."""
    draw = random.Random(4)
    parts = ["a", "B", "é", "1", ".", " ", "  ", "\n", "\t", "\xa0", "　", "▁", "'s", "é", "漢", "\U0001F600", "\r\n", "\r",
             "<s>", "<|endoftext|>", "\x1c", "\x85", " ", "﻿", "<0x41>", "\x00", "!", "foo", "The", "ing"]
    return [None, "", " ", "\n", *("".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(400))]


def test_documents_and_pairs(spark, texts, monkeypatch):
    monkeypatch.setattr(token_links, "RANGE_BYTES", 3000)  # many ranges
    made = [*texts.values(), *odd_texts(), "word " * 800, *["A common line."] * 300]
    df = spark.createDataFrame([(i if i else None, t, 0) for i, t in enumerate(made)], "doc_id long, text string, pair long").repartition(3)
    got = {r[0] or 0: tuple(r)[1:] for r in token_links.align_documents(df, *FILES).collect()}
    expected = aligned(made)
    assert [i for i, e in enumerate(expected) if got[i] != e] == []


def test_pairs_count_documents_and_links(spark):
    df = spark.createDataFrame([(1, "no no no"), (2, "no"), (2, "no"), (3, None)], "doc_id long, text string")
    pairs = token_links.linked_pairs(token_links.index_links(df, *FILES)).collect()
    assert [(r["documents"], r["links"], r["best"]) for r in pairs] == [(3, 5, True)]


def test_no_documents(spark):
    assert token_links.align_documents(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


@pytest.mark.parametrize("documents", [1, 8, 100, 5000])
def test_bitmaps_round_trip(documents):
    draw = np.random.default_rng(1)
    sets = [np.sort(draw.choice(documents, n, replace=False)) for n in (1, documents, (documents + 1) // 2, 1)]
    width = token_links._width(documents)
    packed = token_links.pack_bitmaps(np.concatenate(sets), np.array([len(s) for s in sets]), width)
    slot, row = token_links.read_bitmaps(packed, width)
    assert [np.sort(slot[row == i]).tolist() for i in range(4)] == [s.tolist() for s in sets]
