"""A keyed "latest record wins" table maintained from a file stream.

Each micro-batch is turned into records, of which the one with the greatest ordering struct
stays for each key (``max_by``, a partial aggregation).  They are written under the batch's id,
and reading the table merges what is finished in the same way.  Every ``FANOUT`` batches in a row
are merged into a part of the next level, every ``FANOUT`` of these into one of the level above, and
so on.  So a record is written again once per level, and a read opens few folders however many
batches there were.  After a stop, Structured Streaming replays an unfinished batch with the same id and
the same input files, which replaces what it had written.  Late records never replace newer
ones because the ordering decides.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressoir.sources import writes


def latest_by(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``struct(order)``."""
    rec = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key).agg(F.max_by(rec, F.struct(*order)).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in cols]))


#: Parts that are merged into one of the next level.
FANOUT = 10


def _name(part: tuple[int, int]) -> str:
    """Folder and marker name of the part ``(level, number)``; level 0 holds the batches."""
    return "-".join(map(str, part)) if part[0] else str(part[1])


def _above(part: tuple[int, int]) -> tuple[int, int]:
    return part[0] + 1, part[1] // FANOUT


def _finished(spark: SparkSession, state_dir: str) -> set[tuple[int, int]]:
    names = [n.split("-") for n in writes.marker_names(spark, f"{state_dir}/_finished") if n.replace("-", "").isdigit()]
    return {(int(n[0]) if len(n) > 1 else 0, int(n[-1])) for n in names}


def parts_to_read(finished: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """The finished parts that no finished part of a higher level holds."""
    return sorted(p for p in finished if _above(p) not in finished)


def _merge(spark: SparkSession, state_dir: str, parts: Sequence[tuple[int, int]], schema: T.StructType, key: str,
           order: Sequence[str]) -> DataFrame:
    cols = [f.name for f in schema.fields if f.name != key]
    stored = spark.read.schema(schema).parquet(*[f"{state_dir}/batches/{_name(p)}" for p in parts])
    return latest_by(stored, key, order, cols).select(*schema.fieldNames())


def write_part(spark: SparkSession, state_dir: str, part: tuple[int, int], rows: DataFrame) -> None:
    """Write a part; it counts once its marker is there, and a part written again replaces itself."""
    rows.write.mode("overwrite").parquet(f"{state_dir}/batches/{_name(part)}")
    writes.touch_marker(spark, f"{state_dir}/_finished", _name(part))


def compact(spark: SparkSession, state_dir: str, schema: T.StructType, key: str, order: Sequence[str]) -> None:
    """Merge every complete run of ``FANOUT`` parts that isn't merged yet, lower levels first."""
    finished, level = _finished(spark, state_dir), 0
    while any(p[0] >= level for p in finished):
        for above in sorted({_above(p) for p in finished if p[0] == level} - finished):
            parts = [(level, above[1] * FANOUT + i) for i in range(FANOUT)]
            if finished.issuperset(parts):
                write_part(spark, state_dir, above, _merge(spark, state_dir, parts, schema, key, order))
                finished.add(above)
        level += 1


def read_state(spark: SparkSession, state_dir: str, schema: T.StructType, key: str, order: Sequence[str]) -> DataFrame:
    """The latest record of each key over all finished batches."""
    parts = parts_to_read(_finished(spark, state_dir))
    return _merge(spark, state_dir, parts, schema, key, order) if parts else spark.createDataFrame([], schema)


def run_keyed_latest(spark: SparkSession, source: str, records: Callable[[DataFrame], DataFrame],
                     key: str, order: Sequence[str], state_schema: T.StructType, state_dir: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in ``source`` (a parquet folder) and return the state table.

    ``records`` maps a micro-batch of source rows to rows of ``state_schema``.  The query runs
    with ``availableNow`` and stops when the folder is drained; running it again later picks
    up only new files, thanks to ``checkpoint``.
    """
    cols = [f.name for f in state_schema.fields if f.name != key]
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        new = latest_by(records(batch), key, order, cols).select(*state_schema.fieldNames())
        write_part(spark, state_dir, (0, batch_id), new)
        compact(spark, state_dir, state_schema, key, order)

    query = (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_state(spark, state_dir, state_schema, key, order)
