"""Dropping lines that many documents share, with levelled sorted runs of line hashes.

Documents arrive in batches, largest ids first.  Every batch summarises its own long lines and
is merged against the runs written so far: lines that no run holds form the batch's own sorted
run, with the document that keeps them; lines already held only add to the number of documents.
When a level has gathered a few runs, they are merged into one run of the next level, so a batch
meets few runs however many came before.  Runs are disjoint: a line stands in one run only.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressoir.llm.batches import add_columns, make_rows, with_matches
from pressoir.session import run_dir
from pressoir.sources.tables import read_table

RUN = "line binary, keeper long, n_docs long"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of the line without white space at its ends and with A-Z lowered; None if that
    has fewer than ``min_chars`` code points."""
    line = line.strip().lower()
    if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and different long line: ``doc_id``, ``line`` (its digest)."""
    def compute(rows: pa.RecordBatch) -> dict:
        found = [{k for k in (line_key(x, min_chars) for x in (t or b"").split(b"\n")) if k}
                 for t in pc.cast(rows.column("text"), pa.binary()).to_pylist()]
        ids = np.repeat(np.arange(len(found)), [len(f) for f in found])
        return {"doc_id": rows.column("doc_id").take(pa.array(ids)), "line": [k for f in found for k in f]}
    return make_rows(docs.select("doc_id", "text"), compute, "doc_id long, line binary")


class LineRuns:
    """Sorted runs of the lines seen so far, kept as tables below ``folder``.

    ``add`` merges a batch and may be called again for later batches; ``fanout`` runs of one
    level are compacted into one of the next.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = [[]]
        self.repeats: list[str] = []
        self.written = 0

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(RUN).parquet(*paths) if paths else self.spark.createDataFrame([], RUN)

    def held(self) -> DataFrame:
        return self._read([p for level in self.levels for p in level])

    def _write_run(self, run: DataFrame, level: int) -> None:
        self.written += 1
        path = f"{self.folder}/level{level}-{self.written}"
        run.repartitionByRange("line").sortWithinPartitions("line").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, lines: DataFrame) -> None:
        """Merge a batch of (``doc_id``, ``line``) rows, none of whose documents came before."""
        batch = lines.groupBy("line").agg(F.max("doc_id").alias("keeper"), F.count("*").alias("n_docs"))
        held = self.held().select("line")
        repeats = f"{self.folder}/repeats-{self.written}"
        batch.join(held, "line", "left_semi").write.parquet(repeats)
        self.repeats.append(repeats)
        self._write_run(batch.join(held, "line", "left_anti"), 0)
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                self._write_run(self._read(runs), level + 1)
                self.levels[level] = []

    def shared(self, min_docs: int) -> DataFrame:
        """Lines held by at least ``min_docs`` documents, with the one that keeps them."""
        repeats = self._read(self.repeats).withColumn("keeper", F.lit(None).cast("long"))
        return (self.held().unionByName(repeats).groupBy("line")
                .agg(F.max("keeper").alias("keeper"), F.sum("n_docs").alias("n_docs"))
                .where(F.col("n_docs") >= min_docs))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """``docs`` without lines that ``min_docs`` documents share, but in the largest ``doc_id``.

    Lines are compared without white space at their ends and with A-Z lowered, and count from
    ``min_chars`` code points on.  ``n_lines`` (before) and ``n_dropped`` are added, replacing
    columns of those names; the kept lines of ``text`` stay as they are, joined by line feeds.
    NULL and empty texts are one empty line.  Rows that share a ``doc_id`` count as that many
    documents and are all kept or all dropped from; NULL ids come before all others.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "line-dedup")
    cuts = docs.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = sum((F.when(F.col("doc_id") > c, 1).otherwise(0) for c in cuts), F.lit(0))
    long_lines(docs, min_chars).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/lines")
    lines = spark.read.schema("doc_id long, line binary, batch int").parquet(f"{folder}/lines")
    runs = LineRuns(spark, folder)
    for i in reversed(range(len(cuts) + 1)):
        runs.add(lines.where(F.col("batch") == i))
    runs.shared(min_docs).write.parquet(f"{folder}/shared")  # so that a frequent line's rows can be split over tasks
    drops = (lines.join(spark.read.schema(RUN).parquet(f"{folder}/shared"), "line").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy("doc_id").agg(F.collect_set("line").alias("_drops")))

    def compute(rows: pa.RecordBatch) -> dict:
        texts, n_lines, n_dropped = [], [], []
        for text, dropped in zip(pc.cast(rows.column("text"), pa.binary()).to_pylist(),
                                 rows.column("_drops").to_pylist()):
            before = (text or b"").split(b"\n")
            dropped = set(dropped or ())
            after = [x for x in before if line_key(x, min_chars) not in dropped] if dropped else before
            texts.append(b"\n".join(after).decode())
            n_lines.append(len(before))
            n_dropped.append(len(before) - len(after))
        return {"text": texts, "n_lines": n_lines, "n_dropped": n_dropped}

    return add_columns(with_matches(docs, drops, "doc_id"), compute, "text string, n_lines long, n_dropped long",
                       drop=("_drops",)).select(*[c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")],
                                                "n_lines", "n_dropped")


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines before and dropped, and the digest of what is left, for every stored document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                          F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
