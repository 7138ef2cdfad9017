"""Helpers for running a streaming job as a process."""

import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mentionlake.functions.times import utc_now

_POLL_SECONDS = 0.1


@contextmanager
def stop_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM instead of terminating the process."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    ]
    try:
        yield stop_event
    finally:
        for signum, handler in zip(signals, previous_handlers):
            signal.signal(signum, handler)


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Limit stateful jobs started in this context to at most one state partition per core.

    Every batch commits every partition, so a partition count tuned for large shuffles would dominate
    the cost of a small aggregation. An existing checkpoint keeps its original partition count.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(
        conf_key, min(int(original_value), spark.sparkContext.defaultParallelism)
    )
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def drain(writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _stop_between_batches(query: StreamingQuery) -> None:
    def get_last_batch_id() -> int | None:
        return query.lastProgress and query.lastProgress.batchId

    completed_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == completed_batch_id
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()


def run_stream(
    writer: DataStreamWriter,
    stop_event: threading.Event,
    interval_seconds: float = 10,
    on_idle: Callable[[datetime], None] = lambda now: None,
    outdated: Callable[[], bool] = lambda: False,
) -> None:
    """Run the query until `stop_event` is set or `outdated()` is true, then finish the in-flight batch.

    `on_idle` is called with the current time at each interval when the query is caught up.
    """
    query = writer.trigger(
        processingTime=f"{int(interval_seconds * 1000)} milliseconds"
    ).start()
    try:
        while not (
            stop_event.wait(interval_seconds)
            or query.awaitTermination(_POLL_SECONDS)
            or outdated()
        ):
            status = query.status
            if query.lastProgress and not (
                status["isDataAvailable"] or status["isTriggerActive"]
            ):
                on_idle(utc_now())
    finally:
        # A signal to the whole process group kills the JVM first. The batch is retried on restart.
        with suppress(Py4JError, ConnectionError):
            _stop_between_batches(query)
