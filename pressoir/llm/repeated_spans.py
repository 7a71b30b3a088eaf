"""Removing word sequences that also stand in an earlier document, by level-wise doubling.

A window of ``size`` words can only repeat if every shorter window inside it repeats.  So the
first level looks at short windows alone, and not even at all of them: of the short windows in
each long one, the one with the smallest hash is looked at, which is the same one wherever the long
window occurs.  Only where it repeats in another document is the window twice as long looked at,
until the length is ``size`` or nothing is left.  Few texts take part after the first level.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressoir.llm.batches import add_columns, make_rows, text_bytes, with_matches
from pressoir.llm.words import find_words, hash_ranges, hash_windows, mix
from pressoir.session import run_dir
from pressoir.sources.tables import read_table


def _per_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(hashes ^ (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _listed(hashes: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which of ``hashes`` stand in the list of their own text."""
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    known = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.isin(_per_text(hashes, text), _per_text(known, np.repeat(np.arange(len(counts)), counts)))


class Windows:
    """The windows of ``size`` words of a slice of texts, each with its smallest short window."""

    def __init__(self, column: pa.Array, size: int, short: int):
        data, offsets = text_bytes(column)
        self.words = find_words(data, offsets)
        self.size, self.short = size, short
        self._hashes = hash_ranges(data, self.words.start, self.words.end)
        grams, at = hash_windows(self.words, self._hashes, short)
        n = len(self._hashes)
        full = np.full(n, np.uint64(2 ** 64 - 1))
        full[at] = grams
        span = size - short + 1
        count = max(n - size + 1, 0)
        smallest, self._offset = full[:count].copy(), np.zeros(count, np.int64)
        for k in range(1, span):
            less = full[k:k + count] < smallest
            smallest[less] = full[k:k + count][less]
            self._offset[less] = k
        text = self.words.text
        self.at = np.flatnonzero(text[:count] == text[size - 1:]) if count else np.empty(0, np.int64)

    def inner(self, length: int) -> np.ndarray:
        """Per window the hash of the ``length`` words in it that cover its smallest short one."""
        if not len(self.at):
            return np.empty(0, np.uint64)
        grams, at = hash_windows(self.words, self._hashes, length)
        full = np.zeros(len(self._hashes), np.uint64)
        full[at] = grams
        return full[self.at + np.minimum(self._offset[self.at], self.size - length)]

    def keep(self, chosen: np.ndarray) -> None:
        self.at = self.at[chosen]

    @property
    def text(self) -> np.ndarray:
        return self.words.text[self.at]


def repeated_windows(docs: DataFrame, size: int, short: int) -> DataFrame:
    """Per document the hashes of its windows that an earlier document has: ``doc_id``, ``_seen``."""
    folder = run_dir(docs.sparkSession, "repeated-spans")
    found, before, length = docs, 0, short
    while True:
        def compute(rows: pa.RecordBatch, length=length, before=before) -> dict:
            windows = Windows(rows.column("text"), size, short)
            if before:
                windows.keep(_listed(windows.inner(before), windows.text, rows.column("_seen")))
            hashes, text = windows.inner(length), windows.text
            once = np.unique(_per_text(hashes, text), return_index=True)[1]
            return {"doc_id": rows.column("doc_id").take(pa.array(text[once])), "window": hashes[once].view(np.int64)}

        windows = make_rows(found, compute, "doc_id long, window long")
        owners = (windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                  .where(F.col("first") < F.col("last")).select("window", "first"))
        both = windows.join(owners, "window")
        if length == size:
            both = both.where(F.col("doc_id") > F.col("first"))
        seen = both.groupBy("doc_id").agg(F.collect_list("window").alias("_seen"))
        if length == size:
            return seen
        path = f"{folder}/repeated-{length}"  # written, so that later levels don't start from here again
        seen.write.parquet(path)
        seen = docs.sparkSession.read.schema(seen.schema).parquet(path)
        found, before, length = with_matches(docs, seen, "doc_id", "inner"), length, min(2 * length, size)


def remove_repeats(docs: DataFrame, size: int = 13, short: int = 7) -> DataFrame:
    """``docs`` without the words covered by a window of ``size`` words that also starts in a
    document with a smaller ``doc_id``.

    Windows are judged on the texts as they come.  ``text`` becomes the kept words, joined by
    single spaces; ``n_words`` (before) and ``n_removed`` are added, replacing columns of those
    names.  NULL texts become empty.  Rows that share a ``doc_id`` are not compared with each
    other, and rows without one are left whole.
    """
    texts = docs.select("doc_id", "text")
    results = ("_seen", "n_words", "n_removed")
    others = docs.drop(*results)

    def compute(rows: pa.RecordBatch) -> dict:
        windows = Windows(rows.column("text"), size, short)
        words = windows.words
        windows.keep(_listed(windows.inner(size), windows.text, rows.column("_seen")))
        change = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(change, windows.at, 1)
        np.add.at(change, windows.at + size, -1)
        covered = np.cumsum(change[:-1]) > 0
        kept, removed = [], []
        for text, a, b in zip(pc.cast(rows.column("text"), pa.binary()).to_pylist(), words.first, words.first[1:]):
            split = (text or b"").split()
            gone = covered[a:b]
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(split, gone) if not g] if removed[-1] else split).decode())
        return {"text": kept, "n_words": words.counts, "n_removed": removed}

    return add_columns(with_matches(others, repeated_windows(texts, size, short), "doc_id"), compute,
                       "text string, n_words long, n_removed long", drop=("_seen",))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Words before and removed, and the digest of what is left, for every stored document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
