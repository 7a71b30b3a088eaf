"""Corpus statistics over a table of documents ``(doc_id, text, lang, ...)``.

Tokens are produced per document with array functions and exploded once; counts use partial
aggregation, successor pairs come from zipping a token array with itself shifted by one, so
no window is needed over a document's tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressoir.functions import text as tx
from pressoir.operators.ordering import top_k
from pressoir.sources import tables


def documents(spark: SparkSession, base: str, cols: tuple = ("doc_id", "text", "lang")) -> DataFrame:
    """The documents table, spread over the cluster before tokenisation."""
    return tables.read_spread(spark, base, "documents", list(cols))


def word_occurrences(docs: DataFrame) -> DataFrame:
    """One row per token occurrence (exploded first, then empty tokens dropped, which keeps
    the whole step inside generated code)."""
    toks = F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), tx.WHITESPACE_RUN)
    return docs.select(F.explode(toks).alias("word")).where(F.col("word") != "")


def word_counts_of(docs: DataFrame) -> DataFrame:
    return word_occurrences(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each lower-cased white-space token, punctuation kept."""
    return word_counts_of(documents(spark, base).select("text"))


# DuckDB spells the same split with chr() for the six ASCII white-space characters.
_WS = "'[' || chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || ']+'"
_TOKENS_SQL = f"""
SELECT doc_id, lang, unnest(s) AS word, generate_subscripts(s, 1) AS i
FROM (SELECT doc_id, lang,
             list_filter(regexp_split_to_array(lower(text), {_WS}), lambda x: x <> '') AS s
      FROM documents WHERE text IS NOT NULL)
"""
WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({_TOKENS_SQL}) GROUP BY word"


def top_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    ranked = top_k(word_counts(spark, base), k, [F.col("n").desc(), F.col("word").asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "n")


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNTS_SQL}) ORDER BY rank LIMIT 20
"""


def successor_pairs(docs: DataFrame) -> DataFrame:
    """``(word, next_word)`` for every token, the first token of a document after ``''``."""
    toks = docs.select(tx.words(F.col("text")).alias("t")).where(F.size("t") > 0)
    prev = F.concat(F.array(F.lit("")), F.slice("t", 1, F.size("t") - 1))
    return toks.select(F.explode(F.arrays_zip(prev.alias("word"), F.col("t").alias("next_word")))
                       .alias("p")).select("p.word", "p.next_word")


def word_successors_of(docs: DataFrame) -> DataFrame:
    return successor_pairs(docs).groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n"))


def word_successors(spark: SparkSession, base: str) -> DataFrame:
    """Which word immediately follows which within documents, and how often."""
    return word_successors_of(documents(spark, base).select("text"))


WORD_SUCCESSORS_SQL = f"""
SELECT coalesce(p.word, '') AS word, n.word AS next_word, count(*) AS n
FROM ({_TOKENS_SQL}) n LEFT JOIN ({_TOKENS_SQL}) p ON p.doc_id = n.doc_id AND p.i = n.i - 1
GROUP BY 1, 2
"""


def sample_successors_of(successors: DataFrame, m: int = 5, seed: int = 1) -> DataFrame:
    """``m`` seeded draws with replacement per word, weighted by successor counts.

    In each draw every successor waits an exponential time with its count as the rate, and the
    first to arrive is drawn: that is successor ``i`` with probability ``n_i / sum(n)``.  The
    minimum combines on each task, so a very common word is never gathered in one.
    """
    draws = successors.select("word", "next_word", "n", F.explode(F.sequence(F.lit(1), F.lit(m))).alias("draw"))
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "word", "next_word", "draw"), 11)
    wait = -F.log((bits + F.lit(0.5)) / F.lit(float(2 ** 53))) / F.col("n")
    return draws.groupBy("word", "draw").agg(
        F.min_by("next_word", F.struct(wait, F.col("next_word"))).alias("next_word"))


def sample_successors(spark: SparkSession, base: str, m: int = 5, seed: int = 1) -> DataFrame:
    """For every word, ``m`` seeded draws of a following word."""
    return sample_successors_of(word_successors(spark, base), m, seed)


def letter_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each letter (Unicode category L*), after lower-casing."""
    letters = F.regexp_extract_all(F.lower(F.col("text")), F.lit("\\p{L}"), 0)
    return (documents(spark, base).select(F.explode(letters).alias("letter"))
            .groupBy("letter").agg(F.count(F.lit(1)).alias("n")))


def word_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Token occurrences per token length in code points."""
    return (word_occurrences(documents(spark, base).select("text"))
            .groupBy(F.length("word").cast("int").alias("length"))
            .agg(F.count(F.lit(1)).alias("n_words")))


WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST(length(word) AS INTEGER) AS length, count(*) AS n_words FROM ({_TOKENS_SQL}) GROUP BY 1
"""


def count_matching_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Per document, tokens (case kept) of two or more code points with equal ends."""
    toks = tx.split_tokens(F.col("text"))
    return documents(spark, base).select(
        "doc_id", F.size(F.filter(toks, tx.same_ends)).cast("long").alias("n_matching"))


COUNT_MATCHING_TOKENS_SQL = f"""
SELECT doc_id, CAST(coalesce(len(list_filter(
         regexp_split_to_array(coalesce(text, ''), {_WS}),
         lambda x: length(x) >= 2 AND substring(x, 1, 1) = substring(x, length(x), 1))), 0) AS BIGINT)
       AS n_matching
FROM documents
"""


def replace_marked_span(spark: SparkSession, base: str, start: str = "not", end: str = "bad",
                        replacement: str = "good") -> DataFrame:
    """Each text with the span from ``start`` through ``end`` replaced, when ``end`` is later."""
    d = documents(spark, base)
    i = F.instr(F.col("text"), start)
    j = F.instr(F.col("text"), end)
    return d.select("doc_id", tx.replace_marked_span(F.col("text"), start, end, replacement)
                    .alias("text"), F.coalesce((i > 0) & (j > i), F.lit(False)).alias("changed"))


REPLACE_MARKED_SPAN_SQL = """
SELECT doc_id,
       CASE WHEN instr(text, 'not') > 0 AND instr(text, 'bad') > instr(text, 'not')
            THEN substring(text, 1, instr(text, 'not') - 1) || 'good'
                 || substring(text, instr(text, 'bad') + 3)
            ELSE text END AS text,
       coalesce(instr(text, 'not') > 0 AND instr(text, 'bad') > instr(text, 'not'), false) AS changed
FROM documents
"""


def approx_top_words(spark: SparkSession, base: str, k: int = 20,
                     tracked: int = 10000) -> DataFrame:
    """Frequent words with estimated counts from a mergeable frequent-items sketch.

    Each task keeps a sketch of at most ``tracked`` items; sketches merge in the final
    aggregate, so memory does not grow with the vocabulary.  The estimate error is a small
    fraction of the total token count (about 3.5 / ``tracked``).
    """
    occ = word_occurrences(documents(spark, base).select("text"))
    top = occ.agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    items = top.select(F.posexplode("top").alias("i", "e")).select(
        F.col("e.item").alias("word"), F.col("e.count").alias("n_est"))
    ranked = top_k(items, k, [F.col("n_est").desc(), F.col("word").asc()], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "n_est")


def approx_distinct_words_by_lang(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens per document language (HyperLogLog++, relative error ``rsd``)."""
    d = documents(spark, base).select("lang", F.explode(tx.words(F.col("text"))).alias("word"))
    return d.groupBy("lang").agg(F.approx_count_distinct("word", rsd).cast("double")
                                 .alias("distinct_est"))


APPROX_DISTINCT_WORDS_BY_LANG_SQL = f"""
SELECT lang, CAST(count(DISTINCT word) AS DOUBLE) AS distinct_est FROM ({_TOKENS_SQL}) GROUP BY lang
"""


LETTER_COUNTS_SQL = """
SELECT letter, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(text), '\\p{L}')) AS letter FROM documents
      WHERE text IS NOT NULL)
GROUP BY letter
"""
