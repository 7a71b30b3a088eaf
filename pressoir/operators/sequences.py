"""Operations on keyed, ordered sequences stored as rows ``(key, order..., value)``.

A sequence is never gathered into one array or one task: positions come from
``ordering.positions_within`` and per-key results from partial aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressoir.operators.ordering import global_position, order_columns, positions_within


def collapse_repeats(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                     value: str, pos: str = "pos") -> DataFrame:
    """Rows that start a run of equal ``value`` within each sequence (first row always kept);
    only adjacent repeats collapse.  ``pos`` is the row's position in the full sequence."""
    seq = positions_within(df, keys, order, name=pos, previous=[value])
    keep = (F.col(pos) == 1) | ~F.col(value).eqNullSafe(F.col(f"prev_{value}"))
    return seq.where(keep).drop(f"prev_{value}")


def occurs_in_first_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                      cond: Column, n: int = 4, name: str = "hit") -> DataFrame:
    """Per sequence, whether ``cond`` holds for one of its first ``n`` rows (short sequences are
    judged on the rows they have).  Spark keeps ``n`` rows of a sequence on each task before it
    shuffles them, so long sequences cost no more than short ones."""
    first = Window.partitionBy(*keys).orderBy(*order_columns(order))
    seq = df.withColumn("_cond", F.coalesce(cond, F.lit(False))).withColumn("_pos", F.row_number().over(first))
    return seq.where(F.col("_pos") <= n).groupBy(*keys).agg(F.bool_or("_cond").alias(name))


def last_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
               name: str = "last_value") -> DataFrame:
    """Per sequence, ``value`` of its last row in ``order`` (ascending, NULLs lowest)."""
    return df.groupBy(*keys).agg(F.max_by(value, F.struct(*order)).alias(name))


def order_by_last_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                        name: str = "last_value", position: str = "position") -> DataFrame:
    """Sequences ranked by their final element, ties by key, numbered from 1."""
    last = last_value(df, keys, order, value, name)
    return global_position(last, [name, *keys], name=position)


def merge_ordered(a: DataFrame, b: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  pos: str = "pos") -> DataFrame:
    """Merge two feeds into one ordered sequence per key, duplicates kept, numbered from 1."""
    return positions_within(a.unionByName(b), keys, order, name=pos)


def priority_sort(df: DataFrame, cond: Column, order: Sequence[Column | str],
                  flag: str = "flag", position: str = "position") -> DataFrame:
    """Rows satisfying ``cond`` first, each part in ``order``, numbered from 1."""
    flagged = df.withColumn(flag, F.coalesce(cond, F.lit(False)))
    return global_position(flagged, [F.col(flag).desc(), *order], name=position)
