"""Mixing sources to target weights with hash thresholds.

Every document has a fixed hash.  A source that should give less than it has takes the documents
below a hash threshold; one that should give more takes all of them and those below the threshold
once more.  The thresholds come from histograms: sizes are summed by source and hash bucket, the
bucket in which the running sum meets the budget is found, and only that bucket is split into
finer ones, level by level.  Nothing is sorted, and a larger budget always takes a superset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressoir.llm.columns import set_aside
from pressoir.llm.words import WORD
from pressoir.session import run_dir
from pressoir.sources.tables import read_table

#: Bits of the hash that one histogram level tells apart, and the number of levels.  After the
#: last, a boundary bucket holds one document in 2 ** 40, or rows that are equal.
LEVEL_BITS, LEVELS = 10, 4


def _write(df: DataFrame, path: str) -> DataFrame:
    """``df``, written once and read back, so that its size is known and lost tasks need not
    start from the texts again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def weigh_sources(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Per source its summed ``size`` and its weight: ``weights`` in turn over the sources in
    code-point order, NULL last."""
    totals = sizes.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    return totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                    (turn % len(weights) + 1).cast("int")))


def share_budget(sources: DataFrame, share: float, repeats: float) -> DataFrame:
    """Add ``target``: ``share`` of all sizes dealt by weight, no source above ``repeats`` times
    its size; what a source can't take is dealt again among the others."""
    cap = F.col("source_size") * F.lit(float(repeats))
    per_weight = 0.0
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    while True:
        full = F.col("weight") * F.lit(per_weight) >= cap
        taken, open_weight = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)),
                                         F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight:
            break
        again = (budget - taken) / open_weight
        if again <= per_weight:
            break
        per_weight = again
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(per_weight)))


def _bucket(level: int) -> Column:
    """The hash bits of ``level``, as a number."""
    return F.shiftrightunsigned("_hash", 64 - LEVEL_BITS * (level + 1)).bitwiseAND((1 << LEVEL_BITS) - 1)


def _prefix(level: int) -> Column:
    """All hash bits before ``level``."""
    return F.shiftrightunsigned("_hash", 64 - LEVEL_BITS * level) if level else F.lit(0).cast("long")


def find_thresholds(sizes: DataFrame, sources: DataFrame, folder: str) -> DataFrame:
    """Per source the hash prefix (``_cut``, of all levels) below which documents are taken.

    ``sources`` has ``_source`` and ``budget``.  The last boundary bucket is taken when that
    brings the sum nearer to the budget.
    """
    bounds = sources.select("_source", F.lit(0).cast("long").alias("_cut"), F.col("budget").alias("_left"))
    running = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    for level in range(LEVELS):
        rows = sizes.select("_source", "_size", _prefix(level).alias("_prefix"), _bucket(level).alias("_bucket"))
        inside = rows.join(bounds.withColumnRenamed("_source", "_of"),
                           F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_prefix") == F.col("_cut")))
        histogram = (inside.groupBy("_source", "_cut", "_left", "_bucket").agg(F.sum("_size").alias("_size"))
                     .withColumn("_before", F.coalesce(F.sum("_size").over(running), F.lit(0))))
        # The last bucket that starts below the budget holds the boundary.
        at = (histogram.where((F.col("_before") < F.col("_left")) | (F.col("_before") == 0))
              .groupBy("_source", "_cut", "_left").agg(F.max(F.struct("_bucket", "_before", "_size")).alias("_at")))
        left = F.col("_left") - F.col("_at._before")
        cut = F.col("_cut") * (1 << LEVEL_BITS) + F.col("_at._bucket")
        if level == LEVELS - 1:
            cut = cut + F.when(2 * left > F.col("_at._size"), 1).otherwise(0)
        bounds = _write(at.select("_source", cut.alias("_cut"), left.alias("_left")), f"{folder}/cuts{level}")
    return bounds.select("_source", "_cut")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                repeats: int = 2) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (its source's) and ``copies``,
    how often the mix takes the document.

    The mix holds ``share`` of all words; sources weigh ``weights`` in turn, and none gives more
    than ``repeats`` times its size.  Reruns take the same documents.  NULL texts have size 0;
    NULL is a source of its own; equal rows are taken together.  Input columns with the names of
    results are replaced.
    """
    folder = run_dir(docs.sparkSession, "mixing")
    docs, name_back = set_aside(docs, ("_source", "_hash", "_of", "_whole", "_cut"))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    results = ("size", "source_size", "target", "copies")
    sized = docs.drop(*results).withColumns({"size": size, "_hash": F.xxhash64("doc_id", "text")})
    sizes = _write(sized.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "_hash"),
                   f"{folder}/sizes")
    sources = _write(share_budget(_write(weigh_sources(sizes, weights), f"{folder}/sources"), share, repeats),
                     f"{folder}/targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("_whole", whole)
    cuts = find_thresholds(sizes, sources.select(
        "_source", (F.col("target") - F.col("_whole") * F.col("source_size")).alias("budget")), folder)
    cuts = cuts.withColumnRenamed("_source", "_of")
    found = sources.join(cuts, F.col("_source").eqNullSafe(F.col("_of")), "left").withColumn(
        "_cut", F.when(F.col("target") > F.col("_whole") * F.col("source_size"), F.col("_cut")).otherwise(0))
    plan = _write(found.select("_source", "source_size", "target", "_whole", "_cut"), f"{folder}/plan")
    once_more = F.when(_prefix(LEVELS) < F.col("_cut"), 1).otherwise(0)
    return name_back(sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
                     .withColumn("copies", (F.col("_whole") + once_more).cast("int"))
                     .drop("_source", "_hash", "_whole", "_cut"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes from every stored document, with its source's size and target."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
