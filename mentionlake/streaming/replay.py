"""Replay stored tables through a streaming job to backfill its state or test it."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter

from mentionlake.functions.times import moment
from mentionlake.scratch import scratch_path
from mentionlake.session import run_in_parallel
from mentionlake.sources.files import Files
from mentionlake.streaming.service import drain


def _quantile_boundaries(df: DataFrame, order_col: str, slices: int) -> list:
    if slices < 2:
        return []
    probabilities = [i / slices for i in range(1, slices)]
    return df.agg(percentile_approx(order_col, probabilities, 100)).first()[0] or []


class Replay:
    """Expose each table as a stream in `streams`, delivered in slices of ascending `order_col`.

    All tables are split at the same boundaries: `cuts` if given, otherwise the quantiles of the
    first table. Each slice becomes one micro-batch, regardless of its file count.
    """

    def __init__(
        self,
        tables: Sequence[DataFrame],
        order_col: str,
        slices: int = 3,
        cuts: Sequence | None = None,
    ):
        spark = tables[0].sparkSession
        self._folder = scratch_path(spark, "replay")
        self._files = Files(spark, self._folder)
        cuts = (
            _quantile_boundaries(tables[0], order_col, slices) if cuts is None else cuts
        )
        bounds = [
            moment(cut) if isinstance(cut, datetime) else lit(cut) for cut in cuts
        ]
        slice_index = sum(
            (when(col(order_col) >= bound, 1).otherwise(0) for bound in bounds), lit(0)
        )

        def stage_table(table_index: int, df: DataFrame) -> DataFrame:
            pending_dir = f"{self._folder}/waiting/{table_index}"
            df.withColumn("slice", slice_index).write.parquet(
                pending_dir, partitionBy="slice"
            )
            return spark.readStream.schema(df.schema).parquet(
                f"{self._folder}/inbox/*/{table_index}"
            )

        self.streams = run_in_parallel(
            spark, *(partial(stage_table, *args) for args in enumerate(tables))
        )
        self._files.make_folder(f"{self._folder}/inbox")
        self._waiting = list(range(len(bounds) + 1))

    def _release_next(self) -> None:
        """Stage the next slice of every table and publish them to the streams with a single rename."""
        slice_index = self._waiting.pop(0)
        staging_dir = f"{self._folder}/gathered-{slice_index}"
        self._files.make_folder(staging_dir)
        for table_index in range(len(self.streams)):
            partition_dir = f"{self._folder}/waiting/{table_index}/slice={slice_index}"
            if self._files.exists(partition_dir):
                self._files.move(partition_dir, f"{staging_dir}/{table_index}")
        self._files.move(staging_dir, f"{self._folder}/inbox/{slice_index}")

    def run(self, writer: DataStreamWriter, slices: int | None = None) -> None:
        """Run the job on the given number of `slices` (all remaining by default), then stop.

        The job restarts from its checkpoint for each slice, so it never reads a partially moved
        slice, even on a file system without atomic renames.
        """
        num_slices = (
            len(self._waiting) if slices is None else min(slices, len(self._waiting))
        )
        for _ in range(max(num_slices, 1)):
            if num_slices:
                self._release_next()
            drain(writer)
