"""Grading documents with an ordinal model.

Ratings have an order but no distances.  A cumulative-link model gives each text one score, from
weights of hashed text features that all grades share, and cuts the scale at ordered thresholds:
the probability of at least grade k is the logistic function of score minus threshold k.  That
gives an expected grade, and the probability of at least a wanted grade to select by.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressoir.llm.batches import add_columns, text_bytes, text_slices
from pressoir.llm.training import BUCKETS, descend, held_out, labelled_sample, sigmoid
from pressoir.llm.words import find_words, hash_ranges, mix
from pressoir.sources.tables import read_table

#: Kinds of bytes, for word shapes: lower-case, upper-case, digit; marks stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = _SHAPE[128:] = ord("a")
_SHAPE[65:91], _SHAPE[48:58] = ord("A"), ord("0")


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of all words (a row per kind), the text of each word, words per text.

    Kinds: the word's beginning, the shapes of its two ends, and whether it repeats the one before.
    """
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    shapes = _SHAPE[data]
    start, end = words.start, words.end
    whole = hash_ranges(data, start, end)
    again = np.zeros(len(whole), np.uint64)
    again[1:] = (whole[1:] == whole[:-1]) & (words.text[1:] == words.text[:-1])
    kinds = [hash_ranges(data | np.uint8(32), start, np.minimum(start + 5, end)),
             hash_ranges(shapes, start, np.minimum(start + 2, end)), hash_ranges(shapes, np.maximum(end - 2, start), end), again]
    features = np.stack([(mix(k + np.uint64(i)) % np.uint64(BUCKETS)).astype(np.int32) for i, k in enumerate(kinds)])
    return features, words.text, words.counts


def score_texts(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    features, text, counts = text_features(column)
    return np.bincount(text, weights[features].sum(0), len(counts)) / np.maximum(counts, 1)


def fit(texts: pa.Array, grades: np.ndarray, steps: int = 80, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights of all buckets, and one threshold for each grade above the lowest.

    Thresholds are the first plus positive distances, so they stay in order.
    """
    parts = [text_features(rows.column(0)) for rows in text_slices(pa.record_batch([texts], ["text"]), "text")]
    features, counts = np.concatenate([p[0] for p in parts], 1), np.concatenate([p[2] for p in parts])
    text = np.repeat(np.arange(len(counts)), counts)
    per_word = 1 / np.maximum(counts, 1)[text]
    places, entries = np.unique(features, return_inverse=True)
    entries = entries.reshape(features.shape)
    top, n = int(grades.max()), len(places)
    at_least = grades[:, None] >= np.arange(1, top + 1)

    def gradient(w: np.ndarray) -> np.ndarray:
        score = np.bincount(text, w[:n][entries].sum(0) * per_word, len(counts))
        gaps = np.exp(w[n + 1:])
        cuts = w[n] + np.concatenate([[0], np.cumsum(gaps)])
        upper = np.column_stack([np.ones(len(score)), sigmoid(score[:, None] - cuts), np.zeros(len(score))])
        one = np.maximum(upper[np.arange(len(score)), grades] - upper[np.arange(len(score)), grades + 1], 1e-9)
        slope = upper * (1 - upper)
        low, high = slope[np.arange(len(score)), grades], slope[np.arange(len(score)), grades + 1]
        by_score = -(low - high) / one / len(score)
        by_cut = np.zeros((len(score), top + 2))
        by_cut[np.arange(len(score)), grades] += low / one / len(score)
        by_cut[np.arange(len(score)), grades + 1] -= high / one / len(score)
        cut = by_cut[:, 1:-1].sum(0)
        by_weight = sum(np.bincount(e, by_score[text] * per_word, n) for e in entries)
        return np.concatenate([by_weight + decay * w[:n], [cut.sum()], gaps * cut[::-1].cumsum()[::-1][1:]])

    found = descend(np.concatenate([np.zeros(n), [-1.0], np.zeros(top - 1)]), gradient, steps, 0.2)
    weights = np.zeros(BUCKETS, np.float32)
    weights[places] = found[:n]
    return weights, found[n] + np.concatenate([[0], np.cumsum(np.exp(found[n + 1:]))])


def grade_documents(docs: DataFrame, ratings: DataFrame, wanted: int = 1, most: int = 1500) -> DataFrame:
    """``docs`` with ``held_out``, ``expected_grade``, ``tail_probability`` (of at least grade
    ``wanted``) and ``kept`` (where that is one half or more).

    Learns from about ``most`` documents of each grade (``doc_id``, ``grade`` from 0) that aren't
    held out.  NULL and wordless texts have score 0.  If all ratings are the lowest grade, or there are
    none, nothing is kept.  Columns with the names of results are replaced.
    """
    sample = labelled_sample(docs, ratings, F.col("grade"), most)
    weights, cuts = np.zeros(BUCKETS, np.float32), np.full(wanted, 40.0)
    if len(sample) and sample["label"].max() >= wanted:
        weights, cuts = fit(pa.array(sample["text"], pa.string()), sample["label"].to_numpy().astype(int))
    shared = docs.sparkSession.sparkContext.broadcast((weights, cuts))  # BUCKETS numbers and a few

    def compute(rows: pa.RecordBatch) -> dict:
        weights, cuts = shared.value
        upper = sigmoid(score_texts(rows.column("text"), weights)[:, None] - cuts)
        return {"expected_grade": upper.sum(1), "tail_probability": upper[:, wanted - 1],
                "kept": upper[:, wanted - 1] >= 0.5}

    graded = add_columns(docs.drop("held_out"), compute, "expected_grade double, tail_probability double, kept boolean")
    return graded.withColumn("held_out", held_out(F.col("doc_id")))


def document_grades(spark: SparkSession, base: str) -> DataFrame:
    """Grades of all stored documents: 0 for poor text, 1 for good but toxic, 2 for good text."""
    grade = F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))
    ratings = read_table(spark, base, "labels").select("doc_id", grade.alias("grade"))
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return grade_documents(docs, ratings).select("doc_id", "held_out", "expected_grade", "tail_probability", "kept")
