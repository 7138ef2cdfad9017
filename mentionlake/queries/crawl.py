"""Queries that plan, publish and monitor the crawl, and decode its messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, map_keys, sort_array

from mentionlake import feeds
from mentionlake.functions.json_values import json_field, json_members
from mentionlake.jobs import application
from mentionlake.jobs.crawl import publish_responses, write_manifest
from mentionlake.jobs.ingest import IngestOptions
from mentionlake.operators import decoding, flatten
from mentionlake.plans import audits, crawl
from mentionlake.queries.defaults import scratch_database
from mentionlake.scratch import scratch_path
from mentionlake.sources.config import read_catalog, read_sources
from mentionlake.sources.landed import LandedTables
from mentionlake.sources.messages import FolderLog


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search request for every configured source and coin."""
    tables = LandedTables(spark, data_dir)
    output_path = scratch_path(spark, "manifest")
    return write_manifest(
        spark, tables.sources_file(), tables.coins_file(), output_path
    )


def crawl_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed responses, tagged with their coin, and read them back from their topics."""
    message_log = FolderLog(scratch_path(spark, "topics"))
    publish_responses(LandedTables(spark, data_dir).responses, message_log)
    return decoding.parse_pages(message_log.read(spark)).select(
        col("msg_offset").alias("response_id"),
        "topic",
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        json_field("page", decoding.COIN_KEY, "bigint").alias("currency"),
        array_join(sort_array(map_keys(json_members("page"))), ",").alias("top_keys"),
    )


def crawl_to_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 2, 1, 12)
) -> DataFrame:
    """Run the end-to-end pipeline on the landed responses and return the coin overview."""
    tables = LandedTables(spark, data_dir)
    overview = application.run_pipeline(
        scratch_database(spark, *tables.state()),
        tables.responses,
        FolderLog(scratch_path(spark, "topics")),
        IngestOptions(tables.lexicon),
        as_of,
    )
    leading_cols = ["crypto_id", "crypto_name", "symbol", "added_news", "added_social"]
    return overview.select(
        *leading_cols, *overview.drop("position", *leading_cols).columns
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests, invalid response bodies and empty pages per source and hour."""
    return crawl.feed_health(LandedTables(spark, data_dir).responses)


def crawl_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and coin pairs to retry."""
    tables = LandedTables(spark, data_dir)
    sources = read_sources(spark, tables.sources_file())
    return crawl.crawl_retry_list(
        sources, read_catalog(spark, tables.coins_file()), tables.responses
    )


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, redeliveries, out-of-order messages and the resume offset per log partition."""
    return audits.offset_audit(LandedTables(spark, data_dir).messages)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct message with its item count or skip reason."""
    messages = LandedTables(spark, data_dir).messages
    return decoding.decode_messages(messages, feeds.item_paths(feeds.BUILT_IN_FEEDS))


def _load_normalized_feed(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> DataFrame:
    return flatten.normalize_feed(LandedTables(spark, data_dir).messages, feed).drop(
        "topic"
    )


def normalize_nyt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize NYT article search pages into news rows."""
    return _load_normalized_feed(spark, data_dir, feeds.NYT)


def normalize_guardian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize Guardian content search pages into news rows."""
    return _load_normalized_feed(spark, data_dir, feeds.GUARDIAN)


def normalize_reddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize Reddit listing pages into social rows."""
    return _load_normalized_feed(spark, data_dir, feeds.REDDIT)


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize wire service pages into news rows, using only the feed's declarative definition."""
    return _load_normalized_feed(spark, data_dir, feeds.WIRE_DESK)
