"""Spark session helpers for configuration, the shared working folder and checkpointing."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from patronage.errors import PatronageError
from patronage.files import SharedPath

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs are iterative, and the default cache size of 100 evicts generated code they reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}
_FOLDER_LOCK = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. The master and resources are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("patronage")
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The working folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets one temporary folder, which is
    removed when the application ends.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if folder is None:
            if not is_local(spark):
                raise PatronageError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            folder = f"file:{tempfile.gettempdir()}/patronage-{uuid.uuid4().hex}"
            SharedPath(spark, folder).make_temporary_folder()
        if checkpoint_dir is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique subfolder of the shared folder. It is removed when the application ends."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    SharedPath(spark, folder).make_temporary_folder()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder.

    This truncates the lineage, so later passes and recovery from executor loss don't rescan the source.
    """
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of expensive per-row work, only if there are fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, *keys)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, wait for all of them and return their results in order.

    Analyses alternate between large scans and small jobs, so overlapping them improves executor
    utilization.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def ship_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
