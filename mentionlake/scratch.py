"""Intermediate tables, kept in the shared folder named by `spark.checkpoint.dir`.

A written table outlives any executor, cuts the lineage of iterative jobs, and tells the optimizer
its true size, so that Spark broadcasts it only when it really is small.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from mentionlake.sources.files import Files

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mentionlake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/mentionlake/{prefix}-{uuid.uuid4().hex}"
    scoped_paths = _scoped_scratch_paths.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    DataFrames built inside the block must be consumed before it exits.
    """
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scoped_paths:
            Files(spark, path).remove_own(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so it is computed only once."""
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, measure: Column
) -> tuple[DataFrame, object]:
    """Materialize `rows` and evaluate the aggregate `measure` in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, measure.alias("value")))
    return materialized, observation.get["value"]
