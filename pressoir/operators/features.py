"""Campaign text and category features in long form, ``(id, term/feature, value)``.

These are the same features the model pipeline computes as vectors (tokenizer, stop-word
remover, term counts with a minimum document frequency, IDF, frequency-ordered category
indexes and one-hot slots), written as joins and aggregations so that each step can be
inspected and checked with plain SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressoir.functions import text as tx


def english_stop_words() -> list[str]:
    """Spark ML's default English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def split_by_hash(df: DataFrame, key: str, seed: int, share: float,
                  first: str = "train", second: str = "test", name: str = "part") -> DataFrame:
    """Tag rows ``first`` when the first 8 hex digits of ``md5('seed:key')`` / 16^8 < ``share``.

    The split depends only on the key, never on partitioning or row order.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    u = F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(float(16 ** 8))
    return df.withColumn(name, F.when(u < share, F.lit(first)).otherwise(F.lit(second)))


def tokens(df: DataFrame, id_col: str, text_col: str = "text", pattern: str = tx.NON_WORD_RUN) -> DataFrame:
    """``(id, pos, token)``: lower-cased text split on ``pattern``, empty tokens dropped."""
    t = tx.split_tokens(F.lower(F.col(text_col)), pattern)
    return df.select(id_col, F.posexplode(t).alias("p", "token")).select(
        id_col, (F.col("p") + 1).cast("int").alias("pos"), "token")


def kept_terms(text_col: str, stop_words: Sequence[str] | None = None) -> Column:
    """The lower-cased tokens of a text without stop words, as an array."""
    stop = sorted({w.lower() for w in (stop_words or english_stop_words())})
    # Tokens are already lower-cased; the stop list becomes a hash-set membership test.
    return F.filter(tx.split_tokens(F.lower(F.col(text_col)), tx.NON_WORD_RUN), lambda x: ~x.isin(stop))


def without_stop_words(df: DataFrame, id_col: str, text_col: str = "text",
                       stop_words: Sequence[str] | None = None) -> DataFrame:
    """``(id, pos, token)`` with stop words (compared case-insensitively) removed, renumbered."""
    return df.select(id_col, F.posexplode(kept_terms(text_col, stop_words)).alias("p", "token")).select(
        id_col, (F.col("p") + 1).cast("int").alias("pos"), "token")


def term_counts(toks: DataFrame, id_col: str) -> DataFrame:
    return toks.groupBy(id_col, F.col("token").alias("term")).agg(F.count(F.lit(1)).alias("tf"))


def vocabulary(counts: DataFrame, min_df: float, n_docs: int) -> DataFrame:
    """Terms in at least ``min_df`` documents (a fraction of ``n_docs`` when below 1)."""
    per_term = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    return per_term.where(F.col("df") >= (min_df if min_df >= 1 else min_df * n_docs))


def tf_idf(counts: DataFrame, vocab: DataFrame, n_docs: int, id_col: str) -> DataFrame:
    """``tf × ln((N + 1) / (df + 1))`` for the vocabulary terms of each document."""
    idf = F.log((F.lit(n_docs) + 1) / (F.col("df") + 1))
    return counts.join(vocab.select("term", "df"), "term").select(
        id_col, "term", (F.col("tf") * idf).alias("tfidf"))


def category_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, index, n)``: non-NULL values by falling count, ties by value."""
    parts = [df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(
        F.count(F.lit(1)).alias("n")).select(F.lit(c).alias("column_name"), "value", "n") for c in cols]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("index"), "n")


def indexed_rows(df: DataFrame, index: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """Rows whose every column in ``cols`` has an index, with ``<col>_index`` columns added."""
    out = df
    for c in cols:
        idx = index.where(F.col("column_name") == c).select(
            F.col("value").alias(c), F.col("index").alias(f"{c}_index"))
        out = out.join(idx, c)
    return out


def one_hot_slots(rows: DataFrame, index: DataFrame, cols: Sequence[str], id_col: str) -> DataFrame:
    """``(id, column_name, slot)``: the one-hot slot of each category, NULL for the last one."""
    sizes = index.groupBy("column_name").agg(F.count(F.lit(1)).alias("k"))
    parts = [rows.select(id_col, F.lit(c).alias("column_name"), F.col(f"{c}_index").alias("index"))
             for c in cols]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.join(F.broadcast(sizes), "column_name")
    return long.select(id_col, "column_name",
                       F.when(F.col("index") < F.col("k") - 1, F.col("index")).alias("slot"))
