"""Corpus statistics on small made-up documents."""

from __future__ import annotations

from collections import Counter

from pressoir.plans import corpus

DOCS = [
    (1, "Wine, wine\tWINE\u000bnot bad! ok", "en"),   # vertical tab splits, no-break space does not
    (2, "  aha wine6 a7a q deed  ", "en"),
    (3, None, "fr"),
    (4, "", "fr"),
    (5, "Été à Noël — été", None),
    (2, "  aha wine6 a7a q deed  ", "en"),                     # a repeated row counts again
    (6, "Our cellar was not so bad, really", "en"),
    (7, "a bad cork, or not", "en"),
]


def _write(spark, tables_dir):
    return tables_dir(spark.createDataFrame(DOCS, "doc_id long, text string, lang string"), "documents")


def _tokens(text):
    import re
    return [t for t in re.split(r"[ \t\n\r\f\v]+", text.lower())] if text else []


def test_word_counts_and_lengths(spark, tables_dir):
    base = _write(spark, tables_dir)
    expected = Counter(t for _, text, _ in DOCS for t in _tokens(text) if t)
    got = {r["word"]: r["n"] for r in corpus.word_counts(spark, base).collect()}
    assert got == dict(expected)
    assert got["wine,"] == 1 and got["wine"] == 2 and "bad! ok" in got
    hist = {r["length"]: r["n_words"] for r in corpus.word_length_histogram(spark, base).collect()}
    assert sum(hist.values()) == sum(expected.values())
    assert hist == dict(Counter(len(w) for w in expected.elements()))


def test_top_words_ties_by_word(spark, tables_dir):
    base = _write(spark, tables_dir)
    top = [tuple(r) for r in corpus.top_words(spark, base, k=4).orderBy("rank").collect()]
    counts = Counter(t for _, text, _ in DOCS for t in _tokens(text) if t)
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:4]
    assert top == [(i + 1, w, n) for i, (w, n) in enumerate(expected)]
    assert top[0] == (1, "not", 3) and top[1] == (2, "a7a", 2)


def test_successors_law(spark, tables_dir):
    base = _write(spark, tables_dir)
    succ = {(r["word"], r["next_word"]): r["n"] for r in corpus.word_successors(spark, base).collect()}
    counts = Counter(t for _, text, _ in DOCS for t in _tokens(text) if t)
    ends = Counter([t for t in _tokens(text) if t][-1] for _, text, _ in DOCS if text and text.strip())
    for w, n in counts.items():
        assert sum(v for (a, _), v in succ.items() if a == w) == n - ends.get(w, 0)
    assert succ[("", "aha")] == 2


def test_sample_successors_laws(spark, tables_dir):
    base = _write(spark, tables_dir)
    a = sorted(map(tuple, corpus.sample_successors(spark, base, m=4, seed=3).collect()))
    b = sorted(map(tuple, corpus.sample_successors(spark, base, m=4, seed=3).collect()))
    assert a == b
    succ = {(r["word"], r["next_word"]) for r in corpus.word_successors(spark, base).collect()}
    assert all((w, n) in succ for w, _, n in a)
    assert {w for w, _, _ in a} == {w for w, _ in succ}
    only = {w for w, _ in succ if sum(1 for x, _ in succ if x == w) == 1}
    for w, _, n in a:
        if w in only:
            assert (w, n) in succ


def test_letters_matching_tokens_and_marked_span(spark, tables_dir):
    base = _write(spark, tables_dir)
    letters = {r["letter"]: r["n"] for r in corpus.letter_counts(spark, base).collect()}
    assert letters["é"] == 4 and letters["ë"] == 1 and letters["e"] >= 1 and "—" not in letters and "!" not in letters
    m = {r["doc_id"]: r["n_matching"] for r in corpus.count_matching_tokens(spark, base).collect()}
    assert m[2] == 3 and m[3] == 0 and m[4] == 0
    spans = {r["doc_id"]: (r["text"], r["changed"]) for r in corpus.replace_marked_span(spark, base).collect()}
    assert spans[6] == ("Our cellar was good, really", True)
    assert spans[7] == ("a bad cork, or not", False)
    assert spans[3] == (None, False)


def test_approximate_counts(spark, tables_dir):
    base = _write(spark, tables_dir)
    exact = {r["word"]: r["n"] for r in corpus.word_counts(spark, base).collect()}
    for r in corpus.approx_top_words(spark, base, k=3).collect():
        assert abs(r["n_est"] - exact[r["word"]]) <= 1
    d = {r["lang"]: r["distinct_est"] for r in corpus.approx_distinct_words_by_lang(spark, base).collect()}
    assert set(d) == {"en", None}


def test_a_common_word_draws_successors_by_their_counts(spark):
    counts = spark.createDataFrame([("to", f"w{i}", n) for i, n in enumerate([600, 300, 100])], "word string, next_word string, n long")
    drawn = Counter(r["next_word"] for r in corpus.sample_successors_of(counts, m=4000, seed=5).collect())
    assert sum(drawn.values()) == 4000
    assert all(abs(drawn[f"w{i}"] - 4 * n) < 130 for i, n in enumerate([600, 300, 100]))   # over four deviations
