"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor. Each application works in a new subfolder of its
own, which is removed when the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallylog.files import Files

_scratch_roots: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_dataframes: ContextVar[list[DataFrame]] = ContextVar(
    "materialized in the present scope"
)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique, unused path that is accessible to all executors."""
    shared_dir = _shared_folder(spark)
    if shared_dir not in _scratch_roots:
        root = f"{shared_dir.rstrip('/')}/tallylog-{uuid4().hex}"
        Files(spark, root).make_temporary(root)
        _scratch_roots[shared_dir] = root
    return f"{_scratch_roots[shared_dir]}/{name}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to Parquet and return a DataFrame backed by those files.

    This truncates the lineage, lets multiple consumers reuse one computation and gives the
    optimizer accurate size statistics.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _scoped_dataframes.get([]).append(materialized_df)
    return materialized_df


def stored_bytes(df: DataFrame) -> int | None:
    """Return the on-disk size of a `materialize` result, or None for any other DataFrame."""
    path = _materialized_paths.get(df)
    return Files(df.sparkSession, path).size(path) if path else None


def release(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result. No-op for any other DataFrame."""
    if path := _materialized_paths.pop(df, None):
        Files(df.sparkSession, path).remove(path)


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Release DataFrames materialized in this scope on exit, so long jobs don't accumulate files.

    To keep a result beyond the scope, remove it from the yielded list.
    """
    materialized_dfs: list[DataFrame] = []
    token = _scoped_dataframes.set(materialized_dfs)
    try:
        yield materialized_dfs
    finally:
        _scoped_dataframes.reset(token)
        for df in materialized_dfs:
            release(df)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return _single_machine_folder()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


@cache
def _single_machine_folder() -> str:
    return tempfile.mkdtemp(prefix="tallylog-")
