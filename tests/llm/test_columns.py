"""Tests for Python worker memory usage: bounded batch sizes, a single allocator and cleanup of unused models."""

import gc
import weakref

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from mentionlake.llm.arrays import MemoizedFunction
from mentionlake.llm.columns import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    map_slices,
    broadcast_function,
    use_small_batches,
)


@pytest.fixture
def unconfigured(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    yield spark
    spark.conf.unset(BATCH_BYTES_SETTING)


@pytest.mark.parametrize("text_bytes, rows", [(100_000, 200), (2 * BATCH_BYTES, 3)])
def test_udf_receives_whole_texts_in_bounded_batches(unconfigured, text_bytes, rows):
    def describe_batch(batch: pa.Array) -> list[tuple]:
        return [
            (len(text), len(batch), pa.default_memory_pool().backend_name)
            for text in batch.to_pylist()
        ]

    texts_df = unconfigured.range(rows, numPartitions=1).selectExpr(
        f"rpad(string(id), {text_bytes}, 'x') AS text"
    )
    stats_col = map_slices(
        col("text"),
        describe_batch,
        "struct<size: int, batch: int, pool: string>",
        1 << 30,
    )
    stats = texts_df.select(stats_col.alias("seen")).select("seen.*").collect()
    assert [(row.size, row.pool) for row in stats] == [(text_bytes, "system")] * rows
    assert max(row.batch for row in stats) <= BATCH_BYTES // text_bytes + 1


def test_preserves_existing_session_batch_limit(unconfigured):
    unconfigured.conf.set(BATCH_BYTES_SETTING, "123456789")
    use_small_batches(unconfigured)
    assert unconfigured.conf.get(BATCH_BYTES_SETTING) == "123456789"


def test_unreachable_model_is_garbage_collected_before_next_model_runs(spark):
    broadcast_len = broadcast_function(len)
    gc.disable()
    try:
        stale_model = MemoizedFunction(len)
        stale_model.owner = stale_model
        stale_model = weakref.ref(stale_model)
        assert stale_model() is not None
        assert broadcast_len(pa.array(["a", "b"])) == 2
        assert stale_model() is None
    finally:
        gc.enable()
