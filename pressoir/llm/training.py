"""What the text classifiers share: labelled samples and fitting weights of hashed features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets that features share, and thus the number of weights.
BUCKETS = 1 << 20


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def by_hash(share: Column, *key: str) -> Column:
    """Whether a row belongs to a fixed ``share`` of all rows, by a hash of its ``key``.  A sample
    chosen so needs no sorting, and no task sends more than its part of it."""
    return F.pmod(F.xxhash64(*key), F.lit(1 << 30)) < share * (1 << 30)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: Column, most: int) -> pd.DataFrame:
    """``text`` and ``label`` of labelled documents that aren't held out: about ``most`` of each
    label, or all if there are fewer, chosen by a hash of the id.  An id with several rows gives
    each of its texts and its largest label."""
    known = (labels.select(F.col("doc_id").alias("_id"), label.alias("label")).where("label IS NOT NULL")
             .groupBy("_id").agg(F.max("label").alias("label")).where(~held_out(F.col("_id"))))
    share = F.lit(0.0)
    for value, n in known.groupBy("label").count().collect():  # a label has few values
        share = F.when(F.col("label") == value, most / n).otherwise(share)
    chosen = F.broadcast(known.where(by_hash(share, "_id")))  # about ``most`` rows for each label
    found = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id")).where("text IS NOT NULL")
    return found.select("_id", "text", "label").toPandas().sort_values(["_id", "text"], ignore_index=True)


def descend(weights: np.ndarray, gradient: Callable[[np.ndarray], np.ndarray], steps: int, rate: float,
            least: np.ndarray | float = -np.inf) -> np.ndarray:
    """Minimise by Adam: ``steps`` steps of size ``rate`` from ``weights``, none going below ``least``."""
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        g = gradient(weights)
        mean += 0.1 * (g - mean)
        square += 0.001 * (g * g - square)
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        weights = np.maximum(weights, least)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
