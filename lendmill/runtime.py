"""Utilities for Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lendmill.files import FileSystemClient

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reuse generated classes that the JVM has already JIT-compiled across passes, batches and streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8

_scratch_lock = threading.Lock()
_application_dirs: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_dataframes: ContextVar[list[DataFrame]] = ContextVar("temporary_steps")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the project's tuned defaults, overridden by `settings`."""
    return (
        SparkSession.builder.appName("lendmill")
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime `settings` to the session for the duration of the block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir`, which must be shared by all executors and survive executor loss.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root:
            return root.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendmill-"))
        return sc.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Return this Spark application's scratch directory, which is created on first use and deleted on exit."""
    path_prefix = (
        f"{get_checkpoint_root(spark)}/lendmill/{spark.sparkContext.applicationId}"
    )
    with _scratch_lock:
        if path_prefix not in _application_dirs:
            fs = FileSystemClient(spark)
            application_dir = f"{path_prefix}_{uuid.uuid4().hex[:8]}"
            fs.make_folder(application_dir)
            fs.remove_at_exit(application_dir)
            _application_dirs[path_prefix] = application_dir
        return _application_dirs[path_prefix]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory."""
    return f"{get_application_dir(spark)}/{prefix}_{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame, *, lasting: bool = False) -> DataFrame:
    """Write `df` to shared storage as Parquet and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the Parquet copy also supports
    column pruning and gives the optimizer accurate size statistics. Set `lasting` to keep the copy after the
    enclosing `temporary_steps` block exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    if not lasting:
        _temporary_dataframes.get([]).append(materialized_df)
    return materialized_df


def release_materialized(df: DataFrame) -> None:
    """Delete the files that `materialize` wrote for `df`, if any. Call only once nothing will read them again."""
    if path := _materialized_paths.pop(df, None):
        FileSystemClient(df.sparkSession).remove_now(path)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Release the block's materialized DataFrames on exit, so iterative jobs do not exhaust scratch storage."""
    materialized_dfs: list[DataFrame] = []
    token = _temporary_dataframes.set(materialized_dfs)
    try:
        yield
    finally:
        _temporary_dataframes.reset(token)
        for df in materialized_dfs:
            release_materialized(df)


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, from `records`. Uses Arrow to avoid starting Python workers."""
    return spark.createDataFrame(pyarrow.Table.from_pylist(records), schema)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item in a thread pool, so that independent Spark jobs share the cluster.

    Results preserve the order of `items`. An exception is raised only after all other jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument `jobs` with `map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
