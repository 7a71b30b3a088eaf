"""Each operator's exact results against a plain restatement of its rule in Python."""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pressoir.llm import (line_dedup, ngram_join, packing, personal_data, quality_rules, repeated_spans,
                          source_mixing, text_trees)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_counts(docs, texts):
    for row in quality_rules.judge_quality(docs).collect():
        words = WORD.findall(texts[row.doc_id])
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in texts[row.doc_id].split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.kept and row.base_failed)


def test_estimate_learns_which_votes_are_right():
    patterns = np.array([[1, 0], [1, -1], [-1, -1], [0, 0]])
    good = quality_rules.estimate(patterns, np.array([900.0, 10, 80, 10]))
    assert good[0] > 0.9 and good[2] < 0.1


def test_shared_lines(docs, texts):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").lower()
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    dropped = 0
    for row in line_dedup.drop_shared_lines(docs, min_docs=5, batches=3).collect():
        lines = texts[row.doc_id].split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 40 and len(holders[key(x)]) >= 5 and max(holders[key(x)]) != row.doc_id)]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        dropped += row.n_dropped
    assert dropped == 14


def test_later_batches_meet_earlier_runs(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), fanout=2)
    for ids in ([9, 8], [7], [6, 5], [4]):
        runs.add(spark.createDataFrame([(i, b"all") for i in ids] + [(ids[0], b"own%d" % ids[0])], "doc_id long, line binary"))
    assert [tuple(r) for r in runs.shared(2).collect()] == [(b"all", 9, 6)]
    assert runs.held().count() == 5 and len(runs.levels) > 1


def test_similar_documents(docs, texts):
    grams = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t in texts.items() if (w := WORD.findall(t))}
    alike = {i: {j for j in grams if i != j and len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])} for i in grams}
    rows = {r.doc_id: r for r in ngram_join.similar_documents(docs).collect()}
    assert rows.keys() == texts.keys()
    assert {i: r.n_links for i, r in rows.items()} == {i: len(alike.get(i, ())) for i in texts}
    assert all(rows[i].class_id == rows[j].class_id for i in alike for j in alike[i])
    assert all(r.class_id == r.doc_id for r in rows.values() if not r.n_links)


def test_map_of_ids_loses_none(spark):
    ids = spark.range(0, 90000, 3).withColumnRenamed("id", "doc_id")
    docs = spark.range(90000).selectExpr("id AS doc_id", "'text' AS text")
    kept = {r.doc_id for r in ngram_join.maybe_among(docs, ids).collect()}
    assert kept >= set(range(0, 90000, 3)) and len(kept) < 30200


@pytest.mark.parametrize("length", [13, 7, 9])
def test_repeated_spans(docs, texts, length):
    first = {}
    for i in sorted(texts):
        words = WORD.findall(texts[i])
        for k in range(len(words) - length + 1):
            first.setdefault(tuple(words[k:k + length]), i)
    for row in repeated_spans.remove_repeats(docs, length, short=min(7, length)).collect():
        words = WORD.findall(texts[row.doc_id])
        gone = {k + n for k in range(len(words) - length + 1) if first[tuple(words[k:k + length])] < row.doc_id
                for n in range(length)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_fingerprints(docs, texts):
    falling = sorted(texts, reverse=True)
    after = dict(zip(falling, falling[1:] + falling[:1]))
    for chunks in (1, 4):
        found = {r.doc_id: r.next_text for r in text_trees.with_next_text(docs.select("doc_id", "text"), chunks).collect()}
        assert found == {i: texts[j] for i, j in after.items()}
    rows = text_trees.compare_edits(docs, 4).collect()
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert len(set(prints.values())) == len(set(texts.values())) == len({(texts[i], p) for i, p in prints.items()})
    assert sum(r.near_edited for r in rows) > 3 * sum(r.near_next for r in rows)


def test_an_edit_is_located(spark):
    df = spark.createDataFrame([("a b c\nd e f\n\ng h", "a b c\nd e x\n\ng h")], "one string, other string")
    for name in ("one", "other"):
        df = df.withColumn(f"{name}_print", text_trees.fingerprint(df[name], text_trees.leaf_digests(df[name])))
    row = df.select(text_trees.changed_paragraphs("one_print", "other_print").alias("at"),
                    text_trees.likeness("one_print", "other_print").alias("like")).first()
    assert row["at"] == [1] and 0 < row["like"] < 1


def test_mix_meets_its_targets(docs, texts):
    rows = source_mixing.mix_sources(docs).collect()
    again = {r.doc_id: r.copies for r in source_mixing.mix_sources(docs.repartition(3)).collect()}
    assert again == {r.doc_id: r.copies for r in rows} and set(again.values()) <= {0, 1, 2}
    by_source = defaultdict(list)
    for row in rows:
        assert row["size"] == len(WORD.findall(texts[row.doc_id]))
        by_source[row.source].append(row)
    assert sum(r[0].target for r in by_source.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for group in by_source.values():
        taken = sum(r["size"] * r.copies for r in group)
        assert abs(taken - group[0].target) <= max(r["size"] for r in group)
        assert group[0].target <= 2 * group[0].source_size


def test_packing(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=512).toPandas().sort_values(["sequence_id", "offset"])
    for i, pieces in rows.sort_values("piece").groupby("doc_id"):
        n = len(whole.encode(texts[i], add_special_tokens=False).ids) + 1
        assert pieces.length.tolist() == [min(512, n - k) for k in range(0, n, 512)]
        assert pieces.start.tolist() == list(range(0, n, 512))
        ids = np.array([*whole.encode(texts[i], add_special_tokens=False).ids, 1], "<u4")
        assert pieces.ids_crc32.tolist() == [zlib.crc32(ids[k:k + 512].tobytes()) for k in range(0, n, 512)]
    for _, pieces in rows.groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() <= 512
    assert rows.sequence_id.nunique() <= 1.05 * rows.length.sum() / 512 + 1


@pytest.mark.parametrize("counts, fewest", [({2089: 1000, 1024: 1000, 942: 1000}, 1000),
                                            ({3000: 1000, 1100: 10, 1096: 990}, 1004)])
def test_few_frequent_lengths_fill_the_fewest_sequences(counts, fewest):
    assert packing.best_plan(counts, 4096).sequences == fewest


def best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences that plain best-fit opens, longest piece first."""
    spaces, opened = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(spaces, length)
        if at == len(spaces):
            spaces.append(capacity)
            opened += 1
        insort(spaces, spaces.pop(at) - length)
    return opened


@pytest.mark.parametrize("draw", [lambda d: d.integers(1, 4097, 20000), lambda d: d.integers(1100, 2001, 20000),
                                  lambda d: d.normal(1500, 400, 20000).clip(1, 4096).astype(int),
                                  lambda d: d.integers(830, 1001, 20000)])
def test_broad_lengths_need_hardly_more_sequences_than_best_fit(draw):
    lengths = draw(np.random.default_rng(2)).tolist()
    assert packing.best_plan(Counter(lengths), 4096).sequences <= 1.01 * best_fit(lengths, 4096)


def test_regular_personal_data():
    # Made up for the test: no real person, card or address.
    text = "é mail a.b@c.example, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256, call +1 (555) 010-9999!"
    found = [(personal_data.KINDS[k], text[s:e]) for k, s, e in personal_data.regular_spans(text)]
    assert found == [("email", "a.b@c.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999")]
    odd = "a@b.co_c@d.co @x.co@y.co 1.2.3.4.5.6.7.8 a@b c@d.e"
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert [s[1:] for s in personal_data.regular_spans(odd) if s[0] == 0] == [m.span() for m in plain.finditer(odd)]
