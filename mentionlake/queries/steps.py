"""Queries that run individual ingestion and panel steps so their output can be inspected."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from mentionlake.feeds import BUILT_IN_FEEDS, GUARDIAN, NYT
from mentionlake.functions.json_values import is_json_object
from mentionlake.functions.times import date_range
from mentionlake.operators import channels, constraints, dedup, flatten, ordered
from mentionlake.operators.decoding import parse_pages
from mentionlake.operators.filters import filter_time_range
from mentionlake.operators.unions import union_all
from mentionlake.queries.defaults import AS_OF, FIRST_DAY
from mentionlake.schemas import CHANNELS, MESSAGE_KEY, STAGED_KEY
from mentionlake.scratch import scratch_path
from mentionlake.sources.config import read_topics
from mentionlake.sources.landed import LandedTables
from mentionlake.sources.messages import FolderLog
from mentionlake.streaming.service import drain


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the configured topics as a new subscriber and return delivery stats per partition."""
    tables = LandedTables(spark, data_dir)
    message_log = FolderLog(scratch_path(spark, "topics"))
    message_log.publish(tables.messages)
    message_stream = message_log.subscribe(
        spark, read_topics(spark, tables.sources_file())
    ).selectExpr(*MESSAGE_KEY, "octet_length(msg_value) AS bytes")
    output_path = scratch_path(spark, "received")
    checkpoint_path = scratch_path(spark, "checkpoint")
    drain(
        message_stream.writeStream.options(
            path=output_path, checkpointLocation=checkpoint_path
        ).format("parquet")
    )
    return (
        spark.read.schema(message_stream.schema)
        .parquet(output_path)
        .groupBy("topic", "msg_partition")
        .agg(
            expr("count(*) AS deliveries"),
            expr("min(msg_offset) AS first_offset"),
            expr("coalesce(sum(bytes), 0) AS total_bytes"),
        )
    )


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each distinct message's item array and flag the elements that are JSON objects."""
    messages = LandedTables(spark, data_dir).messages
    items = union_all(
        *(
            flatten.explode_items(
                parse_pages(flatten.route_messages(messages, feed)), feed.items
            )
            for feed in BUILT_IN_FEEDS
        )
    )
    flagged_items = items.select(
        *MESSAGE_KEY, "item_pos", is_json_object("item").alias("is_object")
    )
    return flagged_items.filter("item_pos IS NOT NULL")


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the well-formed articles from both news feeds, without checking constraints."""
    messages = LandedTables(spark, data_dir).messages
    return union_all(
        *(flatten.normalize_feed(messages, feed) for feed in (NYT, GUARDIAN))
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct staged posts that reference a coin missing from the catalog."""
    tables = LandedTables(spark, data_dir)
    checked = constraints.check_foreign_key(tables.social_staging, tables.catalog)
    return checked.filter("unknown_coin").select(*STAGED_KEY, "crypto_id").distinct()


def drop_known_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct staged posts whose URL is not already in the social table."""
    tables = LandedTables(spark, data_dir)
    staged = tables.social_staging.select(*STAGED_KEY, "url")
    return dedup.drop_known_urls(staged, tables.social, STAGED_KEY).distinct()


def first_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged posts, keeping the first per URL and all posts with a null URL."""
    staged = LandedTables(spark, data_dir).social_staging
    return dedup.deduplicate_by_url(
        staged.select(*STAGED_KEY, "crypto_id", "url"), STAGED_KEY
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to the distinct staged posts in arrival order, starting at 1."""
    staged = LandedTables(spark, data_dir).social_staging
    return ordered.assign_ids(staged.select(*STAGED_KEY).distinct(), STAGED_KEY)


def join_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time aggregates per coin and channel that the panels are derived from."""
    tables = LandedTables(spark, data_dir)
    aggregates = channels.join_channels(tables.catalog, tables.news, tables.social)
    count_columns = (
        f"{channel}_{suffix}"
        for channel in CHANNELS
        for suffix in ("count", "positive", "negative")
    )
    return aggregates.select(
        "crypto_id", *count_columns, "social_total_comments", "social_total_score"
    )


def join_periods(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each coin's current and previous daily score totals; null for a day without scores."""
    tables = LandedTables(spark, data_dir)
    coins = tables.catalog.select("crypto_id")
    periods = channels.join_periods(coins, tables.social, as_of, col("score"))
    return periods.toDF("crypto_id", "current_score", "previous_score")


def fill_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count posts per coin and creation date over the period, filling missing days with 0."""
    tables = LandedTables(spark, data_dir)
    period = (
        datetime.combine(first_day, time.min),
        datetime.combine(as_of.date(), time.max),
    )
    daily_counts = channels.count_daily(
        filter_time_range(tables.social, "created_at", *period), "created_at"
    )
    date_spine = date_range(first_day, as_of.date())
    return channels.fill_missing_days(
        tables.catalog.select("crypto_id"), daily_counts, date_spine
    )
