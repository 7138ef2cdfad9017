"""Idempotent micro-batch sinks.

The streaming jobs return unstarted writers so that the caller can choose the trigger.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from mentionlake.scratch import scratch_scope
from mentionlake.sources.table import Table

BatchHandler = Callable[[DataFrame, str], None]

_ROWS_PER_FILE = 1_000_000

# Readers of a live table must finish within this many batches, before their snapshot is deleted.
_RETAINED_VERSIONS = 20


def foreach_batch(
    stream_df: DataFrame, checkpoint: str, handler: BatchHandler, mode: str = "append"
) -> DataStreamWriter:
    """Call `handler(batch_df, load_name)` per micro-batch, committing progress only after it returns.

    `load_name` is stable across retries of a batch and differs between checkpoints.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_df.persist()
        try:
            with scratch_scope(spark):
                handler(batch_df, f"{query_id}.{batch_id}")
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch)


def upsert_into(
    aggregated_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    checkpoint: str,
    after_batch: Callable[[], None] = lambda: None,
) -> DataStreamWriter:
    """Keep `table` in sync with a streaming aggregation by upserting each batch's updated groups.

    Updates contain full totals rather than deltas, so applying them is idempotent.
    """

    def upsert_batch(updates_df: DataFrame, _load_name: str) -> None:
        # count() evaluates every partition, which is required for its state to be committed.
        if row_count := updates_df.count():
            table.upsert(updates_df.coalesce(row_count // _ROWS_PER_FILE + 1), keys)
            table.drop_own_superseded(_RETAINED_VERSIONS)
            after_batch()

    return foreach_batch(aggregated_df, checkpoint, upsert_batch, mode="update")
