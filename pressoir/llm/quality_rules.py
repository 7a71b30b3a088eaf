"""Weakly supervised quality rules.

Simple rules look at counts taken from each whole text and vote "good" or "bad", or abstain.  No
rule is trusted outright: expectation-maximisation over the votes of all documents estimates how
often each rule votes either way on good and on bad documents, and every document gets the
posterior probability of being good.  Documents at or above one half are kept.

There are few different vote patterns (three to the power of the number of rules at most), so
Spark counts the documents per pattern, the estimation runs on those counts, and the posterior
goes back to the documents through a lookup table of the same bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressoir.llm.batches import add_columns, text_bytes
from pressoir.llm.columns import set_aside
from pressoir.llm.words import IS_SPACE, find_words, hash_ranges, hash_windows, mix, sum_by_text
from pressoir.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "_upper long, _letters long, _plain long, _ends long")
BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_IS_SYMBOL = _table(SYMBOLS)
_IS_UPPER = _table(bytes(range(65, 91)))
_IS_LETTER = _table(bytes([*range(65, 91), *range(97, 123)]))
_IN_WORD = _table(b"'-") | _IS_LETTER | (np.arange(256) >= 128)
_ENDS_WORD = _table(b".,;:!?") | _IN_WORD
_IS_STOP = _table(b".!?")
_STARTS_CHAR = np.array([b & 0xC0 != 0x80 for b in range(256)])


def repeated_words(data, words) -> np.ndarray:
    """Which words lie in a window of three words found twice or more in their text."""
    windows, at = hash_windows(words, hash_ranges(data, words.start, words.end), 3)
    keys = mix(windows + words.text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys) + 1, bool)
    twice[1:-1] |= same
    twice[:-2] |= same
    covered = np.zeros(len(words.start), bool)
    hits = at[order[twice[:-1]]]
    for k in range(3):
        covered[hits + k] = True
    return covered


def _line_repeats(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def count_text(rows: pa.RecordBatch) -> dict:
    column = rows.column("text")
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    count = lambda table: sum_by_text(table[data], offsets)
    odd = np.concatenate([[0], np.cumsum(~_IN_WORD[data])])
    last = data[words.end - 1]
    plain = (odd[words.end - 1] == odd[words.start]) & _ENDS_WORD[last]
    return {
        "n_words": words.counts,
        "word_chars": count(_STARTS_CHAR & ~IS_SPACE),
        "n_symbols": count(_IS_SYMBOL),
        "n_dup_lines": [_line_repeats(t or b"") for t in pc.cast(column, pa.binary()).to_pylist()],
        "n_repeat_words": sum_by_text(repeated_words(data, words), words.first),
        "_upper": count(_IS_UPPER), "_letters": count(_IS_LETTER),
        "_plain": sum_by_text(plain, words.first),
        "_ends": sum_by_text(plain & _IS_STOP[last], words.first),
    }


def votes() -> list[Column]:
    """One column per rule: 1 for good, -1 for bad, 0 to abstain.

    A rule that looks for one fault abstains where it finds none, as the text may have others.
    """
    share = lambda name, of="n_words": F.col(name) / F.greatest(F.col(of), F.lit(1))
    fault = lambda found: F.when(found, -1).otherwise(0)
    either = lambda good, bad: F.when(good, 1).when(bad, -1).otherwise(0)
    return [
        either(share("_plain") >= 0.9, share("_plain") < 0.7),     # words of letters, ordinary endings
        either(share("_ends").between(0.02, 0.3), share("_ends") < 0.01),  # sentences come to an end
        fault((share("word_chars") < 2) | (share("word_chars") > 15)),
        fault(share("n_repeat_words") > 0.3),
        fault(share("n_symbols") > 0.1),
        fault(share("_upper", "_letters") > 0.3),
        fault(share("n_dup_lines") > 0.1),
    ]


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of "good" per vote pattern, by expectation-maximisation.

    Good and bad documents each have their own frequencies of the three outcomes of every rule,
    smoothed by one document per outcome.  The start takes patterns without a bad vote for good.
    """
    good = np.where((patterns == -1).any(1), 0.2, 0.9)
    for _ in range(rounds):
        logs = []
        for weight in (counts * good, counts * (1 - good)):
            log = np.full(len(patterns), np.log((weight.sum() + 1) / (counts.sum() + 2)))
            for rule in patterns.T:
                outcomes = np.bincount(rule + 1, weight, 3) + 1
                log += np.log(outcomes / outcomes.sum())[rule + 1]
            logs.append(log)
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return good


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with the text counts, ``base_failed``, ``quality`` (posterior) and ``kept``.

    ``base_failed`` marks texts under 50 words or with more than half of their words in repeated
    windows; these are never kept.  NULL and empty texts have no words and so fail.  Input
    columns with the names of results are replaced; repeated rows are judged alike.
    """
    votes_of = votes()
    names = [f"_vote{i}" for i in range(len(votes_of))]
    hidden = [*names, "_upper", "_letters", "_plain", "_ends"]
    docs, name_back = set_aside(docs, hidden)
    counted = add_columns(docs, count_text, COUNTS).withColumns(dict(zip(names, votes_of)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = counted.groupBy(*names).count().collect()  # 3 ** len(names) rows at most
    patterns = np.array([r[:-1] for r in found], int).reshape(-1, len(names))
    quality = estimate(patterns, np.array([r[-1] for r in found], float))
    lookup = docs.sparkSession.createDataFrame(
        [(*map(int, p), float(q)) for p, q in zip(patterns, quality)],
        ", ".join(f"{n} int" for n in names) + ", quality double")
    return name_back(counted.drop("quality").join(F.broadcast(lookup), names)
                     .withColumn("base_failed", failed)
                     .withColumn("kept", ~failed & (F.col("quality") >= 0.5))
                     .drop(*hidden))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text counts, posterior quality and verdict for every stored document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", *BASE_COUNTS, "base_failed", "kept", "quality")
