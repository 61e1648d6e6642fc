"""Spark session setup, caching helpers and shared storage for data that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_DEFAULT_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Spark's default timestamp encoding (INT96) has no statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each micro-batch plans and runs the same few dozen stages. These options let it reuse the
    # codegen cache and skip capturing the Python call site of every column expression.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Its time zone affects only how results are displayed."""
    builder = SparkSession.builder.appName("kerbwatch")
    if master:
        builder = builder.master(master)
    return builder.config(map=_DEFAULT_OPTIONS | (options or {})).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, configuring it if needed.

    On a cluster, ``spark.checkpoint.dir`` must point to storage shared by all executors.
    In local mode it may be unset, in which case a temporary directory is used.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="kerbwatch-"))
    return context.getCheckpointDir()


def generate_output_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for a job with no configured output folder."""
    return f"{get_shared_folder(spark)}/kerbwatch-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame, fill: bool = False) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed.

    ``fill`` materializes the cache eagerly so that concurrent actions do not each compute it.
    """
    frame.persist()
    try:
        if fill:
            frame.count()
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` to executor disk within a ``with`` block. Lost partitions are recomputed.

    Unlike a checkpoint, this preserves partitioning information for later plans once materialized.
    """
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        yield frame
    finally:
        frame.unpersist()


def side_by_side(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
