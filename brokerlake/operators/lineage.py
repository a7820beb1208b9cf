"""Checkpoint and cache intermediate results so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from brokerlake.sources import files

# Output path of each DataFrame materialized by this process. Only these paths are ever deleted.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_INTERMEDIATE_FRAMES: ContextVar[list[DataFrame]] = ContextVar("temporary steps")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="brokerlake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{shared_folder(spark)}/brokerlake/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and read the result back.

    This truncates the lineage and gives Spark accurate size statistics for planning broadcast joins.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "step")
    rows.write.partitionBy(*partition_by).parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized] = path
    _INTERMEDIATE_FRAMES.get([]).append(materialized)
    return materialized


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the data this thread materialized in the context. Lazy results must not outlive it."""
    intermediates = []
    token = _INTERMEDIATE_FRAMES.set(intermediates)
    try:
        yield
    finally:
        _INTERMEDIATE_FRAMES.reset(token)
        for df in intermediates:
            _remove_materialized(df)


def advance(state: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Materialize ``step(state)`` to replace ``state``, so an iterative job stores at most two states.

    Intermediate results materialized by ``step`` are deleted. If ``state`` was returned by
    :func:`materialize`, it is also deleted and must not be read again.
    """
    with temporary_steps():
        next_state = materialize(step(state))
        _INTERMEDIATE_FRAMES.get().remove(next_state)
    _INTERMEDIATE_FRAMES.get([]).append(next_state)
    _remove_materialized(state)
    return next_state


def _remove_materialized(df: DataFrame) -> None:
    if path := _MATERIALIZED_PATHS.pop(df, None):
        files.remove_own_folder(df.sparkSession, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context, leaving no files behind.

    The cache is populated eagerly so Spark can plan joins with accurate size statistics. Cached
    blocks are recomputed from the lineage if an executor is lost.
    """
    try:
        rows.persist().select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
