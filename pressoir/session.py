"""Session helpers: a sensible local session for scripts and tests, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "pressoir") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.pressoir.scan.partitions", str(cores))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs that write tables, checkpoints or models put them under this folder.  When the
    setting is absent and the session is local (tests, scripts), a fresh temporary folder is
    created and registered as the checkpoint folder; on a cluster the setting is required.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="pressoir-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, run-unique folder under the shared folder for one job's written tables."""
    return f"{shared_dir(spark)}/pressoir-runs/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local tests can use plain file functions."""
    return path[5:] if path.startswith("file:") else path


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers (once per application).

    Python stages that call library functions (the page extractor) need ``pressoir`` on the
    workers; the package is zipped on the driver and registered with ``addPyFile``, which
    Spark copies to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile

    import pressoir
    root = os.path.dirname(os.path.abspath(pressoir.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="pressoir-py-"), "pressoir.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
