"""Streaming ingestion of advert pages into the table of latest advert records per URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pressoir.plans import adverts
from pressoir.streaming.state import run_keyed_latest

ADVERT_STATE = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("region", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("seller", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("km", T.LongType()), T.StructField("price", T.LongType()),
    T.StructField("phone", T.StringType()),
])


def ingest_advert_pages(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse newly landed advert pages and keep the latest record per URL (greatest
    ``fetched_at``, then greatest ``page_id``)."""
    return run_keyed_latest(spark, source, adverts.records_of, "url", ["fetched_at", "page_id"],
                            ADVERT_STATE, state_dir, checkpoint, max_files_per_trigger)
