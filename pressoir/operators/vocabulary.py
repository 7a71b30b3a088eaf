"""Finding the terms of a large vocabulary in texts, in one pass over each text."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pressoir.session import ship_package

#: Most terms searched for at once; a larger vocabulary is split, and texts are read once for each part.
MOST_TERMS = 200_000


def build_automaton(terms: Iterable[str]):
    """The automaton that finds all of ``terms`` at once (Aho and Corasick, 1975)."""
    import ahocorasick
    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, len(term))
    found.make_automaton()
    return found


def _inside_word(text: str, at: int) -> bool:
    return 0 <= at < len(text) and unicodedata.category(text[at])[0] in "LMN"


def whole_terms(automaton, text: str) -> set[str]:
    """Terms in ``text`` with no letter, mark or digit directly before or after them."""
    out = set()
    for last, size in automaton.iter(text):
        if not _inside_word(text, last + 1) and not _inside_word(text, last - size):
            out.add(text[last + 1 - size:last + 1])
    return out


def find_terms(df: DataFrame, text: str, vocabulary: DataFrame, out: str = "term") -> DataFrame:
    """One row for each row of ``df`` and each term that its column ``text`` holds as a whole, in the new
    column ``out``; the text itself is left out.

    ``vocabulary`` has one string column; NULL and empty terms are never found.  Terms that overlap all
    count, and each counts once a row.  Texts and terms are compared as they are, case included.
    """
    spark = df.sparkSession
    ship_package(spark)
    terms = vocabulary.toDF("term").where("term != ''").distinct().persist()
    parts = -(-terms.count() // MOST_TERMS)
    kept = df.drop(text).columns
    schema = df.select(*kept, F.array(F.lit("")).alias(out)).schema
    arrow = to_arrow_schema(schema)

    def search(broadcast: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = build_automaton(broadcast.value)
            for batch in batches:
                found = [sorted(whole_terms(automaton, t)) for t in batch.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, arrow.field(out).type)], schema=arrow)
        return run

    found = []
    for part in range(parts):
        chosen = terms.where(F.pmod(F.xxhash64("term"), F.lit(parts)) == part)
        broadcast = spark.sparkContext.broadcast([r["term"] for r in chosen.collect()])
        found.append(df.where(F.col(text).isNotNull()).mapInArrow(search(broadcast), schema))
    terms.unpersist()
    if not found:
        found = [df.where(F.lit(False)).select(*kept, F.array(F.lit("")).alias(out))]
    return reduce(DataFrame.unionByName, found).withColumn(out, F.explode(out))
