"""Persist intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rentalmart.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
# Scratch folders owned by each active `short_lived_tables` scope, outermost first.
_scratch_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("blocks", default=())


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as set in the session config.

    The setting is optional only in local mode, where it defaults to a temporary folder
    that is deleted on process exit.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_folder or _create_temp_folder(sc.master))
    return configured_folder or sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="rentalmart-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its rows, ordering and partitioning."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Write `df` to Parquet and read it back.

    Unlike a checkpoint, the result has size statistics for choosing a join strategy and supports
    column pruning. If `lasting` is true, the table outlives the innermost `short_lived_tables` scope.
    """
    folder = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(folder)
    if scopes := _scratch_scopes.get()[:-1] if lasting else _scratch_scopes.get():
        scopes[-1].append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(files.literal(folder))


def materialize_by(
    df: DataFrame, column: str, values: Sequence[str]
) -> dict[str, DataFrame]:
    """Materialize `df` in one pass, partitioned by a string column.

    Return a DataFrame for each of `values` found in the column. Values must not need escaping in a path.
    """
    spark = df.sparkSession
    folder = new_scratch_path(df.sparkSession, "table")
    df.filter(df[column].isin(*values)).write.parquet(folder, partitionBy=column)
    if scopes := _scratch_scopes.get():
        scopes[-1].append(folder)
    stored_df = spark.read.schema(df.schema).parquet(files.literal(folder))
    written_values = (
        value
        for value in values
        if files.find_last_glob_match(
            spark, f"{files.literal(folder)}/{column}={value}"
        )
    )
    return {
        value: stored_df.filter(stored_df[column] == value) for value in written_values
    }


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders `materialize` created in this scope so jobs do not leak scratch data."""
    scratch_folders: list[str] = []
    token = _scratch_scopes.set((*_scratch_scopes.get(), scratch_folders))
    try:
        yield
    finally:
        _scratch_scopes.reset(token)
        for folder in scratch_folders:
            fs, path = files.resolve_hadoop_path(spark, folder)
            fs.delete(path, True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
