"""Running vectorised text code inside Spark tasks.

Spark partitions and shuffles the rows; these helpers hand a task's Arrow batches to a function
in slices of about ``SLICE_BYTES`` of text, so that the working arrays stay small however many
long texts follow each other.  One text is never split here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pressoir.session import ship_package

SLICE_BYTES = 1 << 20


def text_slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows whose ``column`` holds about ``size`` bytes."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of ``column``, one after the other, and the n + 1 offsets
    between them.  NULL counts as an empty text."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], dict], fields: str | T.StructType,
                text: str = "text", drop: tuple = ()) -> DataFrame:
    """``df`` with the columns that ``compute`` returns for each slice of rows.

    ``fields`` declares the new columns.  Input columns of the same names, in any case, are
    replaced; those in ``drop`` are left out; all others pass through unchanged.
    """
    ship_package(df.sparkSession)
    new = fields if isinstance(fields, T.StructType) else T.StructType.fromDDL(fields)
    gone = {f.name.lower() for f in new} | {d.lower() for d in drop}
    kept = [f for f in df.schema if f.name.lower() not in gone]
    schema = T.StructType([*kept, *new])
    arrow = to_arrow_schema(schema)
    names = [f.name for f in kept]

    def run(batches):
        for batch in batches:
            for rows in text_slices(batch, text):
                made = compute(rows)
                columns = [rows.column(n) for n in names] + [made[f.name] for f in new]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) and c.type == f.type else
                     c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                     for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def make_rows(df: DataFrame, compute: Callable[[pa.RecordBatch], dict], fields: str,
              text: str = "text", size: int = SLICE_BYTES) -> DataFrame:
    """A new table of the rows that ``compute`` returns, as columns, for each slice of ``df``."""
    ship_package(df.sparkSession)
    schema = T.StructType.fromDDL(fields)
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for rows in text_slices(batch, text, size):
                made = compute(rows)
                yield pa.RecordBatch.from_arrays([made[f.name].cast(f.type) if isinstance(made[f.name], pa.Array) else
                                                  pa.array(made[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def with_matches(df: DataFrame, other: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``other``'s further columns to ``df`` on ``key``, NULL keys matching each other."""
    right = other.withColumnRenamed(key, "_match_key")
    return df.join(right, df[key].eqNullSafe(F.col("_match_key")), how).drop("_match_key")
