"""Finding toxic sentences from document labels alone (multiple-instance learning).

Only whole documents are labelled.  Each sentence gets a probability from the hashed beginnings and
whole forms of its words, and a document is toxic if any of its sentences is: the probabilities
are combined by noisy-or, one minus the product of what is left.  Training follows the document
labels through that combination to the sentences, which can then be located.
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

#: Bytes as they count for words: lower case, and a blank for all but letters.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))
_PREFIXES = (4, 5)


class Sentences:
    """Sentences with words of a slice of texts, and the hashed features of their words."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        letters = _LETTERS[self.data]
        words = find_words(letters, self.offsets)
        ends = np.concatenate([[0], np.cumsum(_ENDS_SENTENCE[self.data])])[words.start]
        new = np.ones(len(ends), bool)
        new[1:] = (ends[1:] != ends[:-1]) | (words.text[1:] != words.text[:-1])
        self.of_word = np.cumsum(new) - 1
        self.text = words.text[new]
        self.start = words.start[new]
        hashes = [hash_ranges(letters, words.start, words.end)]
        hashes += [mix(hash_ranges(letters, words.start, np.minimum(words.start + n, words.end)) + np.uint64(n))
                   for n in _PREFIXES]
        self.features = np.stack([(h % np.uint64(BUCKETS)).astype(np.int32) for h in hashes])

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return weights[-1] + np.bincount(self.of_word, weights[self.features].sum(0), len(self.text))

    def of_texts(self, scores: np.ndarray) -> np.ndarray:
        """Log of the probability that no sentence of a text is toxic, for every text."""
        return np.bincount(self.text, -np.logaddexp(0, scores), len(self.offsets) - 1)

    def passages(self, chosen: np.ndarray) -> list[list[str]]:
        """The words of the chosen sentences, by text, from their first word to the next sentence."""
        found = [[] for _ in self.offsets[1:]]
        for i in np.flatnonzero(chosen):
            end = self.offsets[self.text[i] + 1]
            if i + 1 < len(self.start):
                end = min(end, self.start[i + 1])
            found[self.text[i]].append(self.data[self.start[i]:end].tobytes().decode("utf-8", "ignore").strip())
        return found


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 100, rare: float = 0.5) -> np.ndarray:
    """Weights of all buckets, then the bias.

    Words can only add to toxicity, and each weight costs as much as ``rare`` toxic texts explain,
    so that only features that many toxic texts share get one.
    """
    parts = [Sentences(rows.column(0)) for rows in text_slices(pa.record_batch([texts], ["text"]), "text")]
    text_at = np.cumsum([0, *(len(p.offsets) - 1 for p in parts)])
    sentence_at = np.cumsum([0, *(len(p.text) for p in parts)])
    text = np.concatenate([p.text + n for p, n in zip(parts, text_at)])
    sentence = np.concatenate([p.of_word + n for p, n in zip(parts, sentence_at)]).astype(np.int32)
    features = np.concatenate([p.features for p in parts], 1)
    del parts
    # Only what toxic texts hold can get a weight.
    common = np.zeros(BUCKETS, bool)
    common[features[:, labels[text[sentence]] == 1]] = True
    used = common[features]
    sentence = np.broadcast_to(sentence, used.shape)[used]
    places, entries = np.unique(features[used], return_inverse=True)
    entries = entries.astype(np.int32)
    del features, used
    toxic = labels[text] == 1
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((labels == 0).sum(), 1))[text]
    cost = np.append(np.full(len(places), rare * 0.5 / max(labels.sum(), 1)), 0)

    def gradient(w: np.ndarray) -> np.ndarray:
        scores = w[-1] + np.bincount(sentence, w[entries], len(text))
        none = np.exp(np.bincount(text, -np.logaddexp(0, scores), len(labels)))[text]
        slope = sigmoid(scores) * np.where(toxic, -none / np.maximum(1 - none, 1e-9), 1.0) * share
        return np.append(np.bincount(entries, slope[sentence], len(places)), slope.sum()) + cost

    small = descend(np.append(np.zeros(len(places)), -7.0), gradient, steps, 0.1, np.append(np.zeros(len(places)), -20))
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[places], weights[-1] = small[:-1], small[-1]
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = 1500) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from 0.7 on) and
    ``toxic_sentences``, those with a probability of at least one half.

    Learns from about ``most`` documents of each label (``doc_id``, ``toxic``) that aren't held out.
    NULL and wordless texts score 0; without labels of both kinds all texts do.  Columns with the
    names of results are replaced; repeated rows are scored alike.
    """
    sample = labelled_sample(docs, labels, F.col("toxic"), most)
    weights = np.zeros(BUCKETS + 1, np.float32)
    weights[-1] = -40
    if sample["label"].nunique() == 2:
        weights = fit(pa.array(sample["text"], pa.string()), sample["label"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # BUCKETS + 1 numbers

    def compute(rows: pa.RecordBatch) -> dict:
        found = Sentences(rows.column("text"))
        scores = found.scores(shared.value)
        score = np.clip(-np.expm1(found.of_texts(scores)), 0, 1)
        return {"score": score, "predicted": score >= 0.7, "toxic_sentences": found.passages(scores >= 0)}

    scored = add_columns(docs.drop("held_out"), compute, "score double, predicted int, toxic_sentences array<string>")
    return scored.withColumn("held_out", held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every stored document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return score_toxicity(docs, read_table(spark, base, "labels")).select(
        "doc_id", "held_out", "score", "predicted", "toxic_sentences")
