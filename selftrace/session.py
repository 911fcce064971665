"""Spark session defaults and the shared working folder.

Every job that cuts lineage or writes intermediate tables does so under the folder the
cluster names in ``spark.checkpoint.dir``.  Only on a single machine without that setting
(a laptop, a test) does :func:`work_dir` create a private folder and register it as the
checkpoint directory.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Per-type samples keep up to 10,000 rows; let the per-group limit run map-side.
    "spark.sql.optimizer.windowGroupLimitThreshold": "20000",
    # Rows handed to Python carry whole export documents or workbooks; keep Arrow
    # batches small so a worker holds a bounded number of them at once.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}


def get_session(master: str | None = None, app_name: str = "selftrace", conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder configured for this session, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables; where none is set, a private one on a single machine, an error on a cluster.

    A folder named only in the session's settings is registered with the Spark
    context, so ``checkpoint()`` writes there too.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    found = checkpoint_dir(spark)
    if found:
        spark.sparkContext.setCheckpointDir(found)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="selftrace-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def warehouse_dir(spark: SparkSession, data_dir: str) -> str:
    """Warehouse root for tables derived from ``data_dir``.

    ``selftrace.warehouse.dir`` wins when set; otherwise a folder under
    ``spark.checkpoint.dir``, which later applications find again, or, where that is
    unset too, under the private working folder.  Each input location has its own.
    """
    root = spark.conf.get("selftrace.warehouse.dir", None)
    if not root:
        root = f"{(spark.conf.get('spark.checkpoint.dir', None) or work_dir(spark)).rstrip('/')}/warehouse"
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root.rstrip('/')}/{tag}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the working folder for one run of one job."""
    return f"{work_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there (cuts lineage)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


T = TypeVar("T")


def run_concurrently(tasks: dict[str, Callable[[], T]], workers: int = 6) -> dict[str, T]:
    """Run independent Spark actions from a few driver threads so their jobs share the cluster.

    Each task submits its own jobs; Spark schedules them side by side.  Results come
    back keyed like ``tasks``; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
