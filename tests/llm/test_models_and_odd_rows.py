"""Held-out accuracy of the trained models, and rows that operators must take without failing."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from pressoir.llm import (grading, line_dedup, ngram_join, packing, personal_data, quality_rules, repeated_spans,
                          source_mixing, text_trees, toxicity)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rated(spark):
    """Invented texts: toxic ones hold one of two insults, poor ones shout."""
    draw = random.Random(3)
    rows = []
    for i in range(600):
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(60)]
        toxic, good = i % 4 == 0, i % 3 > 0
        if toxic:
            words[draw.randrange(60)] = draw.choice(["zozzo", "quaffle"])
        text = ". ".join(" ".join(words[k:k + 10]) for k in range(0, 60, 10))
        rows.append((i, text if good else text.upper().replace(" ", "!! "), int(good), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").cache()


def test_toxic_sentences_are_found_from_document_labels(rated):
    scored = toxicity.score_toxicity(rated.select("doc_id", "text"), rated).join(rated.select("doc_id", "toxic"), "doc_id")
    rows = scored.where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in rows) > 0.95 * len(rows)
    located = [s for r in rows if r.toxic for s in r.toxic_sentences]
    assert located and all("zozzo" in s.lower() or "quaffle" in s.lower() for s in located)


def test_grades_keep_good_documents(rated):
    ratings = rated.selectExpr("doc_id", "quality * (2 - toxic) AS grade")
    rows = grading.grade_documents(rated.select("doc_id", "text"), ratings).join(rated, "doc_id").where("held_out").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) > 0.95 * len(rows)
    assert all(0 <= r.expected_grade <= 2 for r in rows)


def test_model_learns_the_regular_spans():
    draw = random.Random(4)
    number = lambda: f"+{draw.randint(1, 9)} {draw.randint(100, 999)} {draw.randint(1000000, 9999999)}"  # made up
    texts = [f"words {draw.randint(1, 99)} and more {number()} then text" for _ in range(300)]
    tagger = personal_data.train_tagger(texts[:250])
    found = tagger.spans([personal_data.classify(t) for t in texts[250:]], [personal_data.cells_to_read(t) for t in texts[250:]])
    assert sum(f == personal_data.regular_spans(t) for f, t in zip(found, texts[250:])) > 40


def test_addresses_with_spelt_out_signs_are_found(spark):
    """All names and addresses are made up for the test."""
    draw = random.Random(6)
    word = lambda: "".join(draw.choice(["ka", "lo", "mi", "ru", "te", "no"]) for _ in range(draw.randint(1, 4)))
    talk = lambda n: " ".join(word() for _ in range(n))
    texts = [f"{talk(30)} {draw.randint(1, 2000)} {talk(9)} {word()}@{word()}.org {talk(5)}" for _ in range(300)]
    asked = {1000: ("write to ", "jane [at] example.org", " for more"), 1001: (talk(20) + " ", "temi (at) rulo (dot) com", ", " + talk(20)),
             1002: (talk(40) + " ", "kano.lo[at]mite.net", ""), 1003: (talk(9) + " 4111 1111 1111 1112 ", "", talk(9))}
    docs = spark.createDataFrame([*enumerate(texts), *((i, "".join(p)) for i, p in asked.items())], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert {i: rows[i].spans for i in asked} == {
        i: f"email:{len(a)}:{len(a) + len(b)}" if b else "" for i, (a, b, _) in asked.items()}
    for i, text in enumerate(texts):
        regular = personal_data.regular_spans(text)
        assert rows[i].base_spans == personal_data.spell(regular) and rows[i].n_email == len(regular) == 1
    assert sum(rows[i].spans != rows[i].base_spans for i in range(300)) <= 3


def test_windows_are_decoded_as_one_sequence():
    tagger, draw = personal_data.Tagger(2), np.random.default_rng(1)
    scores = draw.normal(size=(6, 4, 5))
    tags = tagger.decode(scores, np.array([False, True, True, False, True, True]))
    moves = np.where(tagger._barred, -1e4, tagger._unpack(tagger.weights)[4])
    for run in (slice(0, 3), slice(3, 6)):
        flat, best, paths = scores[run].reshape(-1, 5), np.append(0, np.full(4, -1e9)), [[]] * 5
        for row in flat:
            came = (best[:, None] + moves).argmax(0)
            best = (best[:, None] + moves).max(0) + row
            paths = [[*paths[k], tag] for tag, k in enumerate(came)]
        assert tags[run].ravel().tolist() == paths[best.argmax()]


def test_windows_without_a_span_come_from_all_texts(monkeypatch):
    seen = []
    monkeypatch.setattr(personal_data.Tagger, "fit", lambda self, x, y: seen.append(x))
    numbers = [f"call +1 555 {i:07}" for i in range(150)]  # made up
    personal_data.train_tagger([f"all {i} words" for i in range(200)] + numbers + [f"row # {i}" for i in range(200)])
    assert (seen[0] == personal_data.classify("#")[0]).any()


OPERATORS = {
    "toxicity": lambda d, labels: toxicity.score_toxicity(d, labels),
    "similarity": lambda d, labels: ngram_join.similar_documents(d),
    "fingerprints": lambda d, labels: text_trees.compare_edits(d, 4),
    "quality": lambda d, labels: quality_rules.judge_quality(d),
    "lines": lambda d, labels: line_dedup.drop_shared_lines(d),
    "grades": lambda d, labels: grading.grade_documents(d, labels.selectExpr("doc_id", "quality AS grade")),
    "mixing": lambda d, labels: source_mixing.mix_sources(d),
    "personal data": lambda d, labels: personal_data.find_personal_data(d),
    "spans": lambda d, labels: repeated_spans.remove_repeats(d),
    "packing": lambda d, labels: packing.pack_documents(d, TOKENIZER),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(name, odd_docs, labels):
    assert len(OPERATORS[name](odd_docs, labels).collect()) == odd_docs.count()
    assert OPERATORS[name](odd_docs.limit(0), labels.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["toxicity", "quality", "grades", "mixing"])
def test_further_columns_come_through(name, odd_docs, labels):
    names = ["label", "_id", "_source", "_hash", "_upper", "_vote0", "_cut"]
    named = odd_docs.drop("_hash").selectExpr("*", *(f"concat('{n} of ', coalesce(doc_id, 0)) AS `{n}`" for n in names))
    rows = OPERATORS[name](named, labels).collect()
    assert len(rows) == odd_docs.count()
    assert all(r[n] == f"{n} of {r['doc_id'] or 0}" for r in rows for n in names)


def test_sources_get_their_weights(spark):
    """Sources a, b, c, d and NULL weigh 3, 1, 2, 3 and 1; a and d are too small for their share."""
    words = {"a": 40, "b": 700, "c": 900, "d": 60, None: 300}
    docs = spark.createDataFrame([(i, "word " * 5, s) for s, n in words.items() for i in range(n // 5)],
                                 "doc_id long, text string, source string")
    found = {r[0]: (r[1], r[2]) for r in source_mixing.mix_sources(docs).groupBy("source").agg(
        {"target": "max", "copies": "sum"}).select("source", "max(target)", "sum(copies)").collect()}
    # 3000 words in all: 80 and 120 at twice their size, then 2800 by 1, 2 and 1, of which NULL takes 600.
    expected = {"a": 80, "d": 120, None: 600, "b": 2200 / 3, "c": 4400 / 3}
    assert {s: round(target, 6) for s, (target, _) in found.items()} == {s: round(t, 6) for s, t in expected.items()}
    assert all(abs(5 * taken - expected[s]) <= 10 for s, (_, taken) in found.items())


def test_near_duplicates_go_row_by_row(spark, tmp_path):
    one, other, third, fourth = (" ".join(f"{start}{i}" for i in range(60)) for start in "abcd")
    rows = [(1, one), (5, one + " end"), (5, other), (7, third), (7, third), (None, fourth), (None, fourth), (None, one)]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    corpus_pipeline.drop_lines(spark, docs, "").write.parquet(f"{tmp_path}/stage")
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.read.parquet(f"{tmp_path}/stage"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, fourth), (1, one), (5, other), (7, third)]
