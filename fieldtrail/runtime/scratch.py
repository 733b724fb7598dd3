"""Materialize intermediate results in the cluster's shared checkpoint folder.

Materializing a result truncates its lineage, protects it from executor loss and gives the planner
accurate size statistics. Scratch folders are the only data this library ever deletes.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldtrail.runtime.folders import Folder

COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
"""Write options that halve the size of hex GUIDs, which the default codec cannot compress."""

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_scratch_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


class ScratchFolder(Folder):
    """A randomly named temporary folder, deleted on scope exit or else on application exit."""

    def __init__(self, spark: SparkSession, purpose: str = "rows") -> None:
        super().__init__(
            spark, f"{shared_root(spark)}/fieldtrail-{purpose}-{uuid4().hex}"
        )
        self.create()
        self._files.deleteOnExit(self._hadoop_path)
        _register_cleanup(self.remove)

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)
        self._files.cancelDeleteOnExit(self._hadoop_path)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fieldtrail-"))
    return context.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the block's scratch folders and caches on exit. Required in long-running jobs."""
    with ExitStack() as scope:
        token = _current_scope.set(scope)
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that scans it.

    If ``compact`` is set, the table is written with `COMPACT_PARQUET_OPTIONS`.
    """
    return _save(rows, ScratchFolder(rows.sparkSession), compact)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and release its intermediate scratch tables."""
    folder = ScratchFolder(spark)
    with scratch_scope():
        return _save(step(), folder)


def materialize_with_metric(
    rows: DataFrame, aggregate_expr: str, compact: bool = False
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute a SQL aggregate over them in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.expr(f"{aggregate_expr} AS measure")), compact
    )
    return materialized, observation.get["measure"]


def materialize_with_count(
    rows: DataFrame, condition: str = "true", compact: bool = False
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count those that match ``condition``."""
    return materialize_with_metric(rows, f"count_if({condition})", compact)


def cache_partitions(rows: DataFrame) -> DataFrame:
    """Cache ``rows`` on the executors until the scope exits, preserving their partitioning.

    Unlike a scratch table, this lets later joins avoid a shuffle. It does not truncate lineage:
    lost partitions are recomputed, so ``rows`` should come from a stored table.
    """
    _register_cleanup(rows.unpersist)
    # Populate the cache eagerly: the planner only knows its partitioning once it is computed.
    rows.persist().count()
    return rows


def release_scratch_tables(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing `materialize` results. Other DataFrames are ignored."""
    for df in dfs:
        if (folder := _scratch_folders.pop(df, None)) is not None:
            folder.remove()


def _register_cleanup(cleanup: Callable[[], object]) -> None:
    if (scope := _current_scope.get()) is not None:
        scope.callback(cleanup)


def _save(rows: DataFrame, folder: ScratchFolder, compact: bool = False) -> DataFrame:
    rows.write.mode("append").options(
        **COMPACT_PARQUET_OPTIONS if compact else {}
    ).parquet(folder.path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _scratch_folders[materialized] = folder
    return materialized
