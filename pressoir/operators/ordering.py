"""Numbering rows in a total order without funnelling a group through one task.

``Window.partitionBy(key)`` puts every row of a key in one task, which fails when one key (a
wholesale buyer, a very active user) holds a large share of the rows.  The functions here
number rows with a range-partitioned sort instead: a hot key is spread over as many sorted
partitions as its size needs, and only per-partition row counts (one row per partition) are
combined to turn local row indexes into global positions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pressoir.session import ship_package

_PID = "_ord_pid"
_LOCAL = "_ord_local"


def order_columns(order: Sequence[Column | str]) -> list[Column]:
    """Sort columns; plain names sort ascending with NULLs first."""
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def global_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                    checkpoint: bool = True) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order ``order``.

    Plain column names sort ascending with NULLs first.  The order should be total (a unique
    tie-breaker last), otherwise equal rows are numbered in an arbitrary but consistent way.
    The sorted, locally numbered rows are checkpointed to the shared folder so that the row
    counts and the numbered rows come from one evaluation of the sort.
    """
    cols = order_columns(order)
    sorted_df = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    )
    if checkpoint:
        sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy(_PID).agg(F.count(F.lit(1)).alias("_ord_n"))
    # One row per partition: the running total of the partitions before it.
    offsets = counts.select(
        _PID,
        (F.sum("_ord_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_ord_offset"),
    ).fillna(0, subset=["_ord_offset"])
    return (
        sorted_df.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("_ord_offset") + F.col(_LOCAL) + 1)
        .drop(_PID, _LOCAL, "_ord_offset")
    )


def _differs(a: pa.RecordBatch, b: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Whether rows of ``a`` and ``b`` at the same place differ in ``keys``; NULL equals NULL and
    NaN equals NaN, as in Spark's grouping."""
    out = np.zeros(a.num_rows, bool)
    for key in keys:
        x, y = a.column(key), b.column(key)
        both_missing = pc.and_(x.is_null(nan_is_null=True), y.is_null(nan_is_null=True))
        same = pc.or_(pc.fill_null(pc.equal(x, y), False), pc.and_not(both_missing, pc.xor(x.is_null(), y.is_null())))
        out |= ~same.to_numpy(zero_copy_only=False)
    return out


def _number_sorted(keys: Sequence[str], previous: Sequence[str], schema: T.StructType):
    """A function for ``mapInArrow`` that numbers the sorted rows of a partition within their keys."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, seen, number, groups = None, 0, 0, 0
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            opens = np.ones(n, bool)
            opens[1:] = _differs(batch.slice(1), batch.slice(0, n - 1), keys)
            if before is not None:
                opens[:1] = _differs(batch.slice(0, 1), before, keys)
            at = np.arange(n)
            numbers = at + 1 - np.maximum.accumulate(np.where(opens, at, -number))
            shifted = []
            for c in previous:
                column = batch.column(c)
                head = before.column(c) if before is not None else pa.nulls(1, column.type)
                moved = pa.concat_arrays([head, column.slice(0, n - 1)])
                shifted.append(pc.if_else(pa.array(opens), pa.nulls(n, column.type), moved))
            leading = groups + np.cumsum(opens) == 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(seen + at), pa.array(numbers), pa.array(leading), *shifted], schema=arrow)
            before, seen, number, groups = batch.slice(n - 1), seen + n, int(numbers[-1]), groups + int(opens.sum())

    return run


def positions_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                     name: str = "pos", previous: Sequence[str] = ()) -> DataFrame:
    """Add ``name``, the 1-based position of each row within its ``keys`` group, and for each
    column ``c`` in ``previous`` a column ``prev_c`` holding the value of the preceding row of
    the same group (NULL for the first row).

    Rows are sorted once, by range, so a group of any size is spread over as many tasks as its rows
    need.  Each range numbers its own rows.  Then a table of one row per range tells every range how
    many rows of its first group came before it, and what the last of them held.
    """
    keys, previous = list(keys), list(previous)
    cols = order_columns([*keys, *order])
    ranges = df.repartitionByRange(*cols).sortWithinPartitions(*cols).withColumn(_PID, F.spark_partition_id())
    schema = T.StructType([*ranges.schema, T.StructField(_LOCAL, T.LongType()), T.StructField("_ord_n", T.LongType()),
                           T.StructField("_ord_leading", T.BooleanType()),
                           *(T.StructField(f"prev_{c}", df.schema[c].dataType) for c in previous)])
    ship_package(df.sparkSession)
    numbered = ranges.mapInArrow(_number_sorted(keys, previous, schema), schema).checkpoint()

    key = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])
    edge = F.struct(key.alias("key"), F.col("_ord_n").alias("n"), *[F.col(c).alias(f"p{i}") for i, c in enumerate(previous)])
    edges = numbered.groupBy(_PID).agg(F.max_by(edge, _LOCAL).alias("last"), F.min_by(key, _LOCAL).alias("first"))
    so_far = F.sum("last.n").over(Window.partitionBy("last.key").orderBy(_PID))
    by_range = Window.orderBy(_PID)
    handed = (edges.withColumn("so_far", so_far)
              .select(_PID, "first", F.lag(F.struct("last", "so_far")).over(by_range).alias("before"))
              .where(F.col("before.last.key") == F.col("first"))
              .select(_PID, F.col("before.so_far").alias("_ord_before"),
                      *[F.col(f"before.last.p{i}").alias(f"_ord_p{i}") for i in range(len(previous))]))

    out = numbered.join(F.broadcast(handed), _PID, "left")
    before = F.when(F.col("_ord_leading"), F.col("_ord_before"))
    for i, c in enumerate(previous):
        first_here = before.isNotNull() & (F.col("_ord_n") == 1)
        out = out.withColumn(f"prev_{c}", F.when(first_here, F.col(f"_ord_p{i}")).otherwise(F.col(f"prev_{c}")))
    out = out.withColumn(name, F.col("_ord_n") + F.coalesce(before, F.lit(0)))
    return out.select(*df.columns, name, *[f"prev_{c}" for c in previous])


def top_k(df: DataFrame, k: int, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k (a bounded top-k, no full sort)."""
    cols = order_columns(order)
    head = df.orderBy(*cols).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*cols)))
