"""Spark session setup, and shared scratch storage that lets a job survive executor loss."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tritally.sinks.folder import Folder

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_LIBRARY_ARCHIVE = "tritally-library.zip"
_SETUP_LOCK = threading.RLock()
# Directories created by `materialize` within the current `passing_scratch` context.
_CREATED_DIRS: ContextVar[list[str]] = ContextVar("made_folders")
# Reference counts of active `default_setting` contexts, keyed by session and config key.
_CONF_REF_COUNTS: Counter[tuple[str, str]] = Counter()

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One outreach hub can hold a large share of the facts, so splitting its skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loaders and streams generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Any other session produces the same results."""
    builder = SparkSession.builder.appName("tritally").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session config if it is unset, and unset it when the last thread using it exits."""
    ref_key = spark._jsparkSession.sessionUUID(), name
    with _SETUP_LOCK:
        if (
            is_temporary := ref_key in _CONF_REF_COUNTS
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _CONF_REF_COUNTS[ref_key] += 1
    try:
        yield
    finally:
        if is_temporary:
            with _SETUP_LOCK:
                _CONF_REF_COUNTS[ref_key] -= 1
                if not _CONF_REF_COUNTS[ref_key]:
                    del _CONF_REF_COUNTS[ref_key]
                    spark.conf.unset(name)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted at process exit.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_DIR_CONF_KEY} to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="tritally-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tritally/{prefix}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so Python workers can import it without installing it. Repeated calls are no-ops."""
    with _SETUP_LOCK:
        if any(
            path.endswith(_LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "library"))
        folder.create_bytes(_LIBRARY_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{_LIBRARY_ARCHIVE}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Like `checkpoint`, but write to Parquet and read back, so the planner also gets accurate size statistics.

    Iterative self-joins need this: a checkpoint keeps its size estimate, and squaring that estimate on
    every iteration soon makes planning slower than execution.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.options(**parquet_options).parquet(path)
    _CREATED_DIRS.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories `materialize` created in this context, so streams do not accumulate them."""
    created_dirs: list[str] = []
    token = _CREATED_DIRS.set(created_dirs)
    try:
        yield
    finally:
        _CREATED_DIRS.reset(token)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), created_dirs):
            path.getFileSystem(hadoop_conf).delete(path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. All actions finish before any exception is raised."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
