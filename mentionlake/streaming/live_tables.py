"""Result tables updated incrementally from the mention and message streams.

The aggregations have no watermark, so late mentions are never dropped. Their state has one row per
coin and day, regardless of input volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from mentionlake.functions.measures import (
    count_polarity,
    mean_sentiment,
    sentiment_flag,
    sum_engagement,
)
from mentionlake.functions.times import day_of
from mentionlake.operators.channels import coin_labels, union_channels
from mentionlake.operators.filters import filter_non_null_coin
from mentionlake.operators.sessions import aggregate_time_slots, label_sessions
from mentionlake.schemas import CHANNELS, MESSAGE_KEY
from mentionlake.scratch import materialize
from mentionlake.sources.table import Table
from mentionlake.streaming.sinks import foreach_batch, upsert_into

DAILY_COUNTS_SCHEMA = (
    "crypto_id bigint, event_day date, mentions bigint, positive bigint, negative bigint,"
    " late bigint"
)
SLIDING_METRICS_SCHEMA = (
    "crypto_id bigint, window_start timestamp_ntz, news_count bigint, social_count bigint,"
    " avg_news_sentiment double, avg_social_sentiment double, total_comments bigint,"
    " total_score bigint"
)
OVERVIEW_SCHEMA = (
    "crypto_id bigint, crypto_name string, news_count bigint, social_count bigint,"
    " news_sentiment_score double, social_sentiment_score double, last_fetch timestamp_ntz"
)
SEEN_MESSAGES_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, fetch_date timestamp_ntz"
)
CRAWL_ACTIVITY_SCHEMA = (
    "topic string, slot bigint, first_time timestamp_ntz, last_time timestamp_ntz, messages bigint,"
    " null_values bigint, total_bytes bigint"
)

CRAWL_GAP = timedelta(minutes=60)
_CRAWL_METRICS = {
    "messages": "count(*)",
    "null_values": "count_if(bytes IS NULL)",
    "total_bytes": "coalesce(sum(bytes), 0)",
}


def _channel_counts() -> list[Column]:
    return [
        F.expr(f"count_if(channel = '{name}') AS {name}_count") for name in CHANNELS
    ]


def _channel_score(channel: str) -> Column:
    return F.expr(f"IF(channel = '{channel}', sentiment_score, NULL)")


def stream_daily_counts(
    social: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Count posts per coin and creation date, including how many were fetched on a later day."""
    daily_counts = (
        filter_non_null_coin(social)
        .filter("created_at IS NOT NULL")
        .groupBy("crypto_id", day_of("created_at").alias("event_day"))
        .agg(
            count("*").alias("mentions"),
            *count_polarity(),
            count_if(day_of("fetch_date") > day_of("created_at")).alias("late"),
        )
    )
    return upsert_into(daily_counts, table, ["crypto_id", "event_day"], checkpoint)


def stream_sliding_metrics(
    news: DataFrame,
    social: DataFrame,
    table: Table,
    checkpoint: str,
    hours: int = 24,
    slide_hours: int = 6,
) -> DataStreamWriter:
    """Aggregate volume, sentiment and engagement per coin over sliding windows on `fetch_date`."""
    window = F.window("fetch_date", f"{hours} hours", f"{slide_hours} hours")
    metrics = (
        filter_non_null_coin(union_channels(news, social))
        .groupBy("crypto_id", window)
        .agg(
            *_channel_counts(),
            *(
                mean_sentiment(_channel_score(name)).alias(f"avg_{name}_sentiment")
                for name in CHANNELS
            ),
            *sum_engagement(),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )
    return upsert_into(metrics, table, ["crypto_id", "window_start"], checkpoint)


def stream_summary(
    catalog: DataFrame,
    news: DataFrame,
    social: DataFrame,
    table: Table,
    checkpoint: str,
) -> DataStreamWriter:
    """Maintain all-time counts, sentiment flags and the latest fetch time per coin in the static catalog."""
    coins = coin_labels(catalog).drop("symbol")
    missing_coins = coins.join(table.read(), "crypto_id", "left_anti")
    table.append(
        missing_coins.selectExpr("*", *(f"0 AS {name}_count" for name in CHANNELS))
    )
    metrics = (
        filter_non_null_coin(union_channels(news, social))
        .groupBy("crypto_id")
        .agg(
            *_channel_counts(),
            *(
                sentiment_flag(F.sum(_channel_score(c))).alias(f"{c}_sentiment_score")
                for c in CHANNELS
            ),
            F.max("fetch_date").alias("last_fetch"),
        )
    )
    return upsert_into(
        metrics.join(coins, "crypto_id"), table, ["crypto_id"], checkpoint
    )


def stream_crawl_activity(
    messages: DataFrame,
    seen: Table,
    table: Table,
    checkpoint: str,
    gap: timedelta = CRAWL_GAP,
) -> DataStreamWriter:
    """Append metrics for deduplicated messages per topic and time slot, as input to `crawl_sessions`.

    Duplicates share a timestamp, so each batch checks only its own dates in the day-partitioned
    state table `seen`, and late messages are never dropped.
    """
    message_sizes = messages.selectExpr(
        *MESSAGE_KEY, "msg_time AS fetch_date", "octet_length(msg_value) AS bytes"
    )
    agg_exprs = [F.expr(f"{expr} AS {name}") for name, expr in _CRAWL_METRICS.items()]

    def aggregate_new_messages(batch_df: DataFrame, load_name: str) -> None:
        days = batch_df.agg(collect_set(day_of("fetch_date").cast("string"))).first()[0]
        seen_df = seen.read().filter(
            col("fetch_day").isin([lit(day).cast("date") for day in days])
        )
        new_df = materialize(
            batch_df.dropDuplicates(list(MESSAGE_KEY)).join(
                seen_df, list(MESSAGE_KEY), "left_anti"
            )
        )
        # Write the metrics before `seen`, so a retried write never treats its own messages as duplicates.
        table.append(
            aggregate_time_slots(new_df, ["topic"], "fetch_date", gap, *agg_exprs),
            load_name,
        )
        seen.append(new_df, load_name)

    return foreach_batch(message_sizes, checkpoint, aggregate_new_messages)


def crawl_sessions(activity: DataFrame, gap: timedelta = CRAWL_GAP) -> DataFrame:
    """Sessionize crawl activity per topic, returning each session's start time, end time and volume."""
    agg_exprs = [
        F.max("last_time").alias("last_time"),
        *(F.sum(name).alias(name) for name in _CRAWL_METRICS),
    ]
    slots = activity.groupBy("topic", "slot").agg(
        F.min("first_time").alias("first_time"), *agg_exprs
    )
    return (
        label_sessions(slots, ["topic"], gap)
        .groupBy("topic", col("session_start").alias("first_time"))
        .agg(*agg_exprs)
    )
