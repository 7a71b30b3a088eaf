"""Keeping CPU-heavy per-row stages spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Session setting: the number of partitions that scans for parsing and tokenising are dealt over.
SCAN_PARTITIONS = "spark.pressoir.scan.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal ``df`` over as many partitions as the session setting ``SCAN_PARTITIONS`` asks for;
    without the setting, leave it as it is.

    It helps with tables stored as one large row group, which Spark reads in a single task.
    """
    wanted = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(wanted)) if wanted else df
