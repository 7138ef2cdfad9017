"""Additive aggregates per channel, coin and creation day, which feed six of the seven dashboard panels.

All-time metrics do not depend on the as-of time, so they can be stored and updated incrementally.
Trailing metrics do depend on it, and need only the last week's mentions.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from mentionlake.functions.measures import count_polarity, sentiment_totals
from mentionlake.functions.times import day_of, moment
from mentionlake.operators.channels import DAY, count_periods, union_channels
from mentionlake.schemas import CHANNELS

AGGREGATE_KEYS = ("channel", "crypto_id", "day")
LONGEST_WINDOW = timedelta(days=7)


def all_time_metrics() -> list[Column]:
    return [count("*").alias("count"), *count_polarity(), *sentiment_totals()]


def trailing_metrics(as_of: datetime, compat: bool) -> list[Column]:
    is_recent = col("fetch_date") >= moment(as_of - DAY)
    sentiment = col("sentiment_score")
    current_score, previous_score = count_periods(as_of, col("score"), overlap=compat)
    return [
        count_if(col("fetch_date") >= moment(as_of - LONGEST_WINDOW)).alias("week"),
        count_if(is_recent).alias("recent_count"),
        count_if(is_recent & (sentiment >= 0)).alias("recent_positive"),
        count_if(is_recent & (sentiment < 0)).alias("recent_negative"),
        *count_periods(as_of, lit(1), overlap=compat),
        current_score.alias("current_score"),
        previous_score.alias("previous_score"),
    ]


def aggregate_mentions(
    news: DataFrame, social: DataFrame, metrics: Sequence[Column]
) -> DataFrame:
    """Aggregate `metrics` by `AGGREGATE_KEYS` in a single scan. `day` is null for articles."""
    return (
        union_channels(news, social.withColumn("day", day_of("created_at")))
        .groupBy(*AGGREGATE_KEYS)
        .agg(*metrics)
    )


def merge_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge rows with the same keys by summing their metrics."""
    return aggregates.groupBy(*AGGREGATE_KEYS).agg(
        *(F.sum(c).alias(c) for c in aggregates.drop(*AGGREGATE_KEYS).columns)
    )


def aggregate_per_coin(coins: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Return every coin with its metrics per channel, prefixed `news_` and `social_`. Counts are never null."""
    metric_cols = aggregates.drop(*AGGREGATE_KEYS).columns
    sum_exprs = (
        f"sum({name}) FILTER (WHERE channel = '{c}') AS {c}_{name}"
        for c in CHANNELS
        for name in metric_cols
    )
    count_cols = [
        f"{c}_{name}"
        for c in CHANNELS
        for name in metric_cols
        if name.endswith(("count", "positive", "negative"))
    ]
    return coins.join(
        aggregates.groupBy("crypto_id").agg(*map(expr, sum_exprs)), "crypto_id", "left"
    ).fillna(0, count_cols)
