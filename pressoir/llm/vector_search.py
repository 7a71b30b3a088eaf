"""Exact search for the vectors with the largest inner products, with a table of pivot distances.

The distances of every vector to the same pivots are computed once.  By the triangle inequality two
vectors are at least as far apart as their distances to any pivot differ, and their inner product is
``(|q|² + |v|² - distance²) / 2``; so the greatest difference over all pivots bounds it from above.
Candidates are compared in the order of this bound until it falls below the scores already found
(Micó, Oncina and Vidal, Pattern Recognition Letters, 1994).

Vectors are sorted by their nearest pivot and cut into blocks, queries into tiles; each tile meets
each block in a task's hands, never more than that.  How much the bounds save depends on the data:
vectors that lie in clusters are skipped in numbers, evenly spread ones mostly have to be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressoir.llm.training import by_hash
from pressoir.operators.ordering import global_position
from pressoir.session import ship_package

#: Vectors in a block and queries in a tile.
BLOCK, TILE = 4096, 1024
PIVOTS = 64
#: About as many vectors are looked at to choose the pivots.
SAMPLE = 4096
#: Candidates compared before their bound is looked at again; doubles each time.
STEP = 256
#: Stands for a missing id, which comes after all others.
NO_ID = (1 << 63) - 1


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of ``sample`` far from each other: each next one is the farthest from those chosen."""
    chosen, far = [], np.full(len(sample), np.inf)
    while len(chosen) < count and len(sample):
        at = int(far.argmax())
        if not far[at]:
            break
        chosen.append(sample[at])
        far = np.minimum(far, ((sample - sample[at]) ** 2).sum(axis=1))
    return np.array(chosen, np.float64).reshape(len(chosen), -1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _measure(pivots: np.ndarray):
    """Adds each vector's square, its distances to the pivots, and the nearest pivot."""
    def run(batches):
        for batch in batches:
            v = _matrix(batch.column("vector")).astype(np.float64)
            distance = np.sqrt(np.stack([((v - p) ** 2).sum(axis=1) for p in pivots], axis=1))
            flat = pa.ListArray.from_arrays(np.arange(len(v) + 1, dtype=np.int32) * len(pivots), distance.ravel())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((v ** 2).sum(axis=1)), flat, pa.array(distance.argmin(axis=1)), pa.array(distance.min(axis=1))],
                [*batch.schema.names, "square", "distances", "cell", "near"])
    return run


class Rows:
    """Vectors of one block or tile as numpy arrays."""

    def __init__(self, rows: pa.StructArray):
        field = {f.name: rows.field(i) for i, f in enumerate(rows.type)}
        self.position, self.id = field["position"].to_numpy(), field["vec_id"].to_numpy()
        self.vector, self.square = _matrix(field["vector"]), field["square"].to_numpy()
        self.distances = _matrix(field["distances"])
        self.wanted = field["query"].to_numpy(zero_copy_only=False)
        self.floor = field["floor"].to_numpy(zero_copy_only=False) if "floor" in field else None
        # Sums of products are exact in floating point, which is faster, while they stay below 2^53.
        if self.vector.shape[1] * float(np.abs(self.vector).max(initial=0)) ** 2 < 2.0 ** 52:
            self.vector = self.vector.astype(np.float64)

    def products(self, query: np.ndarray, some: np.ndarray | slice = slice(None)) -> np.ndarray:
        rows = self.vector[some]
        if rows.dtype != query.dtype:
            rows, query = rows.astype(np.int64), query.astype(np.int64)
        return (rows @ query).astype(np.int64)


def _floors(k: int):
    """For the queries of each block, the ``k``-th best score within the block: no less is wanted."""
    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                rows = Rows(batch.column("rows").slice(i, 1).flatten())
                wanted = np.flatnonzero(rows.wanted)
                floor = np.full(len(wanted), np.nan)
                if len(rows.id) > k:
                    for n, q in enumerate(wanted):
                        floor[n] = np.partition(np.delete(rows.products(rows.vector[q]), q), -k)[-k]
                yield pa.RecordBatch.from_arrays([pa.array(rows.position[wanted]), pa.array(floor, from_pandas=True)],
                                                 ["position", "floor"])
    return run


def best_of_block(queries: Rows, rows: Rows, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's number and its ``k`` best rows and scores in the block, but for rows that can't be among its
    ``k`` best of all.  Ties go to the smaller id, and a query never meets its own row."""
    found = []
    for i in range(len(queries.id)):
        apart = np.abs(rows.distances - queries.distances[i]).max(axis=1)
        bound = (queries.square[i] + rows.square - apart ** 2) / 2 + 1  # one more than any rounding error
        bound[rows.position == queries.position[i]] = -np.inf
        floor = np.nan_to_num(queries.floor[i], nan=np.finfo(float).min)
        order = np.flatnonzero(bound >= floor)
        order = order[np.argsort(-bound[order])]
        best, scores, at, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, STEP
        while at < len(order) and bound[order[at]] >= floor:
            more = order[at:at + step]
            best = np.concatenate([best, more])
            scores = np.concatenate([scores, rows.products(queries.vector[i], more)])
            top = np.lexsort([rows.id[best], -scores])[:k]
            best, scores = best[top], scores[top]
            if len(best) == k:
                floor = max(floor, scores[-1])
            at, step = at + step, 2 * step
        found.append((i, best, scores))
    return found


def _search(k: int):
    def run(batches):
        for batch in batches:
            for n in range(len(batch)):
                queries, rows = (Rows(batch.column(c).slice(n, 1).flatten()) for c in ("queries", "rows"))
                for i, best, scores in best_of_block(queries, rows, k):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), x[i])) for x in (queries.position, queries.id)] +
                        [pa.array(rows.id[best]), pa.array(scores)], ["position", "query_id", "vec_id", "score"])
    return run


def nearest_by_product(vectors: DataFrame, query: Column, k: int = 5) -> DataFrame:
    """For each row of ``vectors`` (``vec_id`` long, ``vector`` array<long>) for which ``query`` holds, the
    ``k`` other rows with the largest inner products: ``query_id, rank, vec_id, score``, ties by the
    smaller ``vec_id``, NULL last.

    Repeated rows are rows of their own, as queries and as matches.  Shorter vectors are as if filled
    up with zeros.  NULL vectors take no part; components must not be NULL.  Scores must fit in 63 bits.
    An empty table, or one without queries, gives no rows.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.where("vector IS NOT NULL")
    total, width = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    width = max(width, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = vectors.select(F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id"), filled.alias("vector"), F.coalesce(query, F.lit(False)).alias("query"))
    sample = rows.where(by_hash(F.lit(SAMPLE / max(total, 1)), "vec_id", "vector")).select("vector").toPandas()["vector"]
    pivots = choose_pivots(np.array([*sample, [0] * width], np.float64), PIVOTS)
    if not len(pivots):
        pivots = np.zeros((1, width))

    measured = rows.mapInArrow(_measure(pivots), "vec_id long, vector array<long>, query boolean, square double,"
                               " distances array<double>, cell long, near double")
    placed = global_position(measured, ["cell", "near", "vec_id"]).drop("cell", "near")
    columns = ["position", "vec_id", "vector", "query", "square", "distances"]
    blocks = placed.groupBy(F.expr(f"(position - 1) div {BLOCK}").alias("block")).agg(F.collect_list(F.struct(*columns)).alias("rows"))
    blocks = blocks.checkpoint()
    floors = blocks.select("rows").mapInArrow(_floors(k), "position long, floor double")
    wanted = global_position(placed.where("query").join(floors, "position"), ["position"], "place")
    tiles = wanted.groupBy(F.expr(f"(place - 1) div {TILE}").alias("tile")).agg(F.collect_list(F.struct(*columns, "floor")).alias("queries"))

    count = lambda n, size: F.sequence(F.lit(0).cast("long"), F.lit((n - 1) // size).cast("long"))
    n_queries = placed.where("query").count()
    if not n_queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    meeting = (tiles.withColumn("block", F.explode(count(total, BLOCK)))
               .join(blocks.withColumn("tile", F.explode(count(n_queries, TILE))), ["tile", "block"]))
    found = meeting.select("queries", "rows").mapInArrow(_search(k), "position long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("position").orderBy(F.desc("score"), "vec_id"))
    known = lambda c: F.nullif(F.col(c), F.lit(NO_ID)).alias(c)
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(known("query_id"), "rank", known("vec_id"), "score")


def embedding_matches(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches, by inner product in steps of 1/256, of every stored embedding whose id is
    divisible by 50.  Embeddings that are NULL or hold NULL, NaN or infinite components take no part."""
    table = spark.read.parquet(f"{base}/embeddings.parquet")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.when(F.coalesce(whole, F.lit(False)), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))
    return nearest_by_product(table.select("vec_id", vector.alias("vector")), F.col("vec_id") % 50 == 0)
