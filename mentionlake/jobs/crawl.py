"""Crawl jobs: write the request manifest for the fetcher and publish the fetched responses."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count_if, xxhash64

from mentionlake.operators.decoding import OK, tag_responses
from mentionlake.plans.crawl import request_manifest
from mentionlake.sources.config import read_catalog, read_sources
from mentionlake.sources.messages import MessageLog

log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    """Counts of published and skipped responses, plus the skipped responses with their `reason`."""

    published: int
    skipped: int
    skipped_responses: DataFrame


def write_manifest(
    spark: SparkSession, sources_path: str, coins_path: str, output_dir: str
) -> DataFrame:
    """Write the next crawl's requests as JSON lines to the new directory `output_dir`, and read them back."""
    manifest = request_manifest(
        read_sources(spark, sources_path), read_catalog(spark, coins_path)
    )
    manifest.write.json(output_dir)
    return spark.read.schema(manifest.schema).json(output_dir)


def _fingerprint(responses: DataFrame) -> str:
    """Return an order-independent fingerprint of the responses."""
    count, digest = responses.agg(
        F.count("*"), bit_xor(xxhash64(*responses.columns))
    ).first()
    return f"{count}x{(digest or 0) % 2**64:016x}"


def publish_responses(responses: DataFrame, sink: MessageLog) -> PublishResult:
    """Publish every response whose body is a JSON object to its source's topic, tagged with its coin.

    Idempotent for directory sinks: republishing the same responses is a no-op.
    """
    tagged_df = tag_responses(responses)
    observation = Observation()
    is_valid = col("status") == OK
    metrics = (
        count_if(is_valid).alias("published"),
        count_if(~is_valid).alias("skipped"),
    )
    is_new = sink.publish_crawl(
        tagged_df.observe(observation, *metrics).filter(is_valid),
        _fingerprint(responses),
    )
    skipped_df = tagged_df.filter(~is_valid).selectExpr(
        "msg_offset AS response_id", "topic AS source_name", "status AS reason"
    )
    if not is_new:
        log.warning("these responses have been published before")
        return PublishResult(0, 0, skipped_df.limit(0))
    result = PublishResult(**observation.get, skipped_responses=skipped_df)
    if result.skipped:
        log.warning(
            "skipped %d responses whose body is not a JSON object", result.skipped
        )
    return result
