"""Connected components of a large graph, as a table of labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema("a long, b long").parquet(path)


def label_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for the nodes of ``edges``
    (``a``, ``b``) that aren't that smallest one.

    In turn every node hands its larger, then its smaller neighbours to the smallest one it
    knows, until each component is a star.  A round is an aggregation and a join; its edges are
    written below ``folder``, so a lost task repeats one round at most.
    """
    edges = _written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), f"{folder}/edges")
    before, turn = None, 0
    while True:
        turn += 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = (edges.join(least, F.col("b") == F.col("n")).select("a", F.col("m").alias("b"))
                 .where("a != b").distinct())
        large = _written(large, f"{folder}/large{turn}")
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        small = large.join(least, F.col("a") == F.col("n"))
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", "m")).where("a != b")
        edges = _written(small.distinct(), f"{folder}/small{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = now
