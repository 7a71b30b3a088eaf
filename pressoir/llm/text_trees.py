"""Document fingerprints: Merkle trees over sections and paragraphs.

Blank lines part sections and line feeds part paragraphs.  A paragraph's node is the digest of its
text, a section's that of its paragraphs' nodes, and the root that of the sections' nodes, so equal
roots mean equal texts.  Below a paragraph, every group of ``LEAF_WORDS`` words has a short digest.

A fingerprint is a string: the root, a colon, and the digests of all groups, with a comma between
paragraphs and a slash between sections.  ``likeness`` and ``changed_paragraphs`` compare stored
fingerprints without the texts.  All of it is column expressions.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressoir.sources.tables import read_table

LEAF_WORDS, LEAF_DIGITS = 4, 6
_LEAF = rf"(?: *+[^ ]++ ?+){{1,{LEAF_WORDS}}}| ++"


def _sections(text: Column, of_paragraph) -> Column:
    return F.transform(F.split(text, "\n\n"), lambda s: F.transform(F.split(s, "\n"), of_paragraph))


def leaf_digests(text: Column) -> Column:
    """Digests, as numbers, of all groups of words, by section and paragraph."""
    return _sections(text, lambda p: F.transform(
        F.regexp_extract_all(p, F.lit(_LEAF), F.lit(0)),
        lambda x: F.xxhash64(x).bitwiseAND(16 ** LEAF_DIGITS - 1)))


def fingerprint(text: Column, leaves: Column) -> Column:
    """The fingerprint of ``text``, which isn't NULL, with its ``leaf_digests``."""
    node = lambda children: F.md5(F.concat_ws("", children))
    root = node(F.transform(_sections(text, lambda p: F.md5(p)), node))
    digits = lambda x: F.substring(F.hex(x + 16 ** LEAF_DIGITS), 2, LEAF_DIGITS)  # with leading zeros
    spelt = F.transform(leaves, lambda s: F.concat_ws(",", F.transform(s, lambda p: F.concat_ws("", F.transform(p, digits)))))
    return F.concat(root, F.lit(":"), F.concat_ws("/", spelt))


def shared_leaves(a: Column, b: Column) -> Column:
    """Share of different leaves that two sets have in common (0 if both are empty)."""
    return F.coalesce(F.size(F.array_intersect(a, b)) / F.nullif(F.greatest(F.size(a), F.size(b)), F.lit(0)), F.lit(0.0))


def likeness(one: str, other: str) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1 (equal texts)."""
    a, b = (F.array_distinct(F.regexp_extract_all(F.substring_index(c, ":", -1), F.lit(f"[0-9A-F]{{{LEAF_DIGITS}}}"),
                                                  F.lit(0))) for c in (one, other))
    return F.when(F.col(one) == F.col(other), 1.0).otherwise(shared_leaves(a, b))


def changed_paragraphs(one: str, other: str) -> Column:
    """Numbers, from 0, of the paragraphs of ``one`` that differ from ``other``'s at that place."""
    a, b = (F.split(F.substring_index(c, ":", -1), "[,/]") for c in (one, other))
    places = F.sequence(F.lit(0), F.size(a) - 1)
    return F.filter(places, lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))


def _chunk(order: str, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` the column reaches, by binary search."""
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    table = F.array(*[F.lit(b).cast("long") for b in bounds])
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= F.col(order), at + step).otherwise(at))


def with_next_text(docs: DataFrame, chunks: int) -> DataFrame:
    """``docs`` with ``next_text``, the text of the next document by falling ``doc_id``; the first
    document follows the last.

    The ids are cut into ``chunks`` ranges of about equal number, ordered one by one.  The first
    document of each range also goes, as a guest, to the end of the range above it.
    """
    keyed = docs.withColumn("_order", F.coalesce(F.col("doc_id"), F.lit(-sys.maxsize - 1)))
    cuts = keyed.select(F.percentile_approx("_order", [i / chunks for i in range(1, chunks)], 10 * chunks)).first()[0]
    keyed = keyed.withColumn("_chunk", _chunk("_order", sorted(set(cuts or [0]))))
    heads = sorted(keyed.groupBy("_chunk").agg(F.max("_order")).collect())  # a row per range
    guests = [(first, heads[(i + 1) % len(heads)][0]) for i, (_, first) in enumerate(heads)]
    guests = F.broadcast(docs.sparkSession.createDataFrame(guests, "_order long, _above int"))
    both = (keyed.join(guests, "_order", "left")
            .withColumn("_place", F.explode(F.array_compact(F.array(
                F.struct(F.lit(False).alias("guest"), F.col("_chunk").alias("chunk")),
                F.when(F.col("_above").isNotNull(), F.struct(F.lit(True).alias("guest"), F.col("_above").alias("chunk"))))))))
    falling = Window.partitionBy("_place.chunk").orderBy("_place.guest", F.desc("_order"), F.xxhash64("text"))
    return (both.withColumn("next_text", F.lead("text").over(falling)).where("NOT _place.guest")
            .drop("_order", "_chunk", "_above", "_place"))


def compare_edits(docs: DataFrame, chunks: int) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last half is replaced by the
    beginning of the next document, and how alike they and the next document's are.

    NULL texts are empty; rows that share an id follow each other; NULL ids come last.
    """
    n = F.length("text")
    edited = F.concat(F.expr("substring(text, 1, length(text) - length(text) div 2)"),
                      F.expr("substring(next_text, 1, int(length(text) div 2))"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = with_next_text(texts, chunks).withColumns({"edited": edited, "n_chars": n.cast("long")})
    columns = ("text", "edited", "next_text")
    found = found.withColumns({f"{c}_leaves": leaf_digests(F.col(c)) for c in columns})
    found = found.withColumns({f"{c}_set": F.array_distinct(F.flatten(F.flatten(f"{c}_leaves"))) for c in columns})
    alike = lambda c: F.when(F.col("text") == F.col(c), 1.0).otherwise(shared_leaves(F.col("text_set"), F.col(f"{c}_set")))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        fingerprint(F.col("text"), F.col("text_leaves")).alias("fingerprint"),
                        fingerprint(F.col("edited"), F.col("edited_leaves")).alias("edited_fingerprint"),
                        alike("edited").alias("near_edited"), alike("next_text").alias("near_next"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all stored documents, each compared with an edit and with its neighbour."""
    return compare_edits(read_table(spark, base, "documents"), 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
