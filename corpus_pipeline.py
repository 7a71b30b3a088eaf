"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept.  ``run`` writes every stage's result to the
shared folder and reads it back, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressoir.llm import line_dedup, ngram_join, packing, quality_rules, source_mixing
from pressoir.session import run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.judge_quality(docs).where("kept").select(*COLUMNS)


def drop_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text.  ``row``
    is a number of each row's own, as ids may be missing or repeated; it is fixed once written."""
    shorter = line_dedup.drop_shared_lines(docs)
    return (shorter.withColumn("n_chars", F.length("text").cast("long"))
            .select(*COLUMNS, F.monotonically_increasing_id().alias("row")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.  Rows are compared
    and dropped by ``row``; a missing id comes last, and a hash decides between equal ids."""
    classes = ngram_join.similar_documents(docs.select(F.col("row").alias("doc_id"), "text"))
    linked = classes.where("n_links > 0").select(F.col("doc_id").alias("row"), "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*COLUMNS), "row").alias("order")
    first = linked.join(docs.select("row", order), "row").groupBy("class_id").agg(F.min("order")["row"].alias("row"))
    others = linked.join(first, "row", "left_anti").select("row")
    return docs.join(others, "row", "left_anti").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    mixed = source_mixing.mix_sources(docs)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line deduplication", drop_lines),
    ("similarity join", keep_one_of_similar),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
