"""Streaming ingestion of library API responses into the current state of every record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressoir.plans import records
from pressoir.streaming.state import run_keyed_latest

LIBRARY_STATE = T.StructType([
    T.StructField("recordid", T.StringType()), T.StructField("reservations", T.LongType()),
    T.StructField("author", T.StringType()), T.StructField("record_ts", T.TimestampType()),
    T.StructField("response_id", T.LongType()),
])


def library_batch_records(batch: DataFrame) -> DataFrame:
    usable = (batch.where((F.col("endpoint") == "library") & (F.col("status") == 200))
              .dropDuplicates(["response_id"]).withColumn("v", F.expr("try_parse_json(body)")))
    return records.library_records_of(usable).where(F.col("recordid").isNotNull())


def ingest_library_responses(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep, per record id, the record with the greatest (record_ts, response_id,
    reservations); older records arriving later change nothing."""
    return run_keyed_latest(spark, source, library_batch_records, "recordid",
                            ["record_ts", "response_id", "reservations"], LIBRARY_STATE,
                            state_dir, checkpoint, max_files_per_trigger)
