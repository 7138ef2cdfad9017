"""Column expressions shared by the corpus operators."""

import gc
import pickle
import string
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, translate
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from mentionlake.llm.arrays import SLICE_BYTES, bounded_slices

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that exceeds the limit, so keep the limit slightly below two slices.
BATCH_BYTES = 2 * SLICE_BYTES - SLICE_BYTES // 8


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Several copies of a batch are held off-heap, where Spark does not track them. The setting is read at job
    execution time, so it must remain set. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


class _PickleByValue:
    """Serializes a broadcast value with cloudpickle, since standard pickle would omit its code."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class _BroadcastFunction:
    """Callable wrapper that lazily loads a broadcast function within a task."""

    def __init__(self, spark: SparkSession, func: Callable):
        self._broadcast = spark.sparkContext.broadcast(_PickleByValue(func))

    @cached_property
    def _function(self) -> Callable:
        # A previous job's model and cache form a reference cycle and would stay in memory until this task ends.
        gc.collect()
        return self._broadcast.value

    def __call__(self, values: pa.Array) -> pa.Array | list:
        return self._function(values)


def broadcast_function(func: Callable) -> Callable:
    """Broadcast a function of bounded size. Each Python worker reuses it and its caches across tasks."""
    spark = SparkSession.active()
    use_small_batches(spark)
    return _BroadcastFunction(spark, func)


def map_slices(
    column: Column,
    func: Callable[[pa.Array], pa.Array | list],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a string or binary column in slices of a few megabytes, regardless of batch size."""
    use_small_batches(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in bounded_slices(batch, max_bytes):
                results = func(batch[row_slice])
                yield (
                    pa.array(results, arrow_type)
                    if isinstance(results, list)
                    else results.cast(arrow_type)
                )

    return arrow_udf(apply_to_slices, spark_type)(column)
