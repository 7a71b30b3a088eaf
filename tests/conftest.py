"""Shared fixtures: one local Spark session, the test-data folder, and table writers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("pressoir-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        d = tempfile.mkdtemp(prefix="pressoir-tests-")
        session.conf.set("spark.checkpoint.dir", d)
        session.sparkContext.setCheckpointDir(d)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tables_dir(tmp_path):
    """A fresh folder and a writer that stores small DataFrames there as ``<name>.parquet``."""
    def write(df, name):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    write.path = str(tmp_path)
    return write
