"""Per-coin metrics for the two mention channels, and their joins to the catalog.

Mentions are always aggregated before being joined to the catalog or to each other, so data skew
across coins does not affect any join.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    when,
)

from mentionlake.functions.measures import (
    count_polarity,
    sentiment_totals,
    sum_engagement,
)
from mentionlake.functions.text import concat_null_as_empty
from mentionlake.functions.times import day_of, moment
from mentionlake.operators.filters import filter_time_range, filter_since
from mentionlake.schemas import CHANNELS, NEWS, SOCIAL

DAY = timedelta(days=1)

_UNIFIED_COLUMN_NAMES = {
    NEWS: {
        "article_id": "item_id",
        "headline": "title",
        "published_date": "event_time",
    },
    SOCIAL: {"post_id": "item_id", "created_at": "event_time"},
}


def union_channels(news: DataFrame, social: DataFrame) -> DataFrame:
    """Union both mention tables, with common `channel`, `item_id`, `title` and `event_time` columns.

    Columns missing from one table are filled with nulls.
    """
    if not ("fetch_day" in news.columns and "fetch_day" in social.columns):
        news, social = news.drop("fetch_day"), social.drop("fetch_day")
    articles, posts = (
        mentions.withColumnsRenamed(_UNIFIED_COLUMN_NAMES[channel]).selectExpr(
            f"'{channel}' AS channel", "*"
        )
        for channel, mentions in ((NEWS, news), (SOCIAL, social))
    )
    return articles.unionByName(posts, allowMissingColumns=True)


def sentiment_text(channel: str) -> Column:
    """Return the text used for sentiment scoring: the headline for news, or the full post."""
    return (
        col("headline")
        if channel == NEWS
        else concat_null_as_empty(". ", "title", "content")
    )


def select_sentiment_texts(news: DataFrame, social: DataFrame) -> DataFrame:
    """Union both mention tables as `channel, id, crypto_id, sentiment_score` and a non-null `text`."""
    articles, posts = (
        mentions.select(
            lit(channel).alias("channel"),
            "id",
            "crypto_id",
            "sentiment_score",
            coalesce(sentiment_text(channel), lit("")).alias("text"),
        )
        for channel, mentions in ((NEWS, news), (SOCIAL, social))
    )
    return articles.union(posts)


def coin_labels(catalog: DataFrame) -> DataFrame:
    return catalog.selectExpr("crypto_id", "name AS crypto_name", "symbol")


def coin_channels(catalog: DataFrame) -> DataFrame:
    """Return one row per coin and channel."""
    return catalog.select("crypto_id", explode(lit(list(CHANNELS))).alias("channel"))


def count_rows(mentions: DataFrame) -> DataFrame:
    """Return a single row with `news_count` and `social_count`."""
    return mentions.selectExpr(
        *(f"count_if(channel = '{c}') AS {c}_count" for c in CHANNELS)
    )


def count_by_entity(mentions: DataFrame, count_column: str = "mentions") -> DataFrame:
    """Count mentions per coin."""
    return mentions.groupBy("crypto_id").agg(count("*").alias(count_column))


def count_daily(
    mentions: DataFrame, time_column: str, keys: Sequence[str] = ("crypto_id",)
) -> DataFrame:
    """Count `mentions` per key and `day`, the date of `time_column`."""
    return mentions.groupBy(*keys, day_of(time_column).alias("day")).agg(
        count("*").alias("mentions")
    )


def count_periods(
    as_of: datetime, weight: Column, overlap: bool = True
) -> list[Column]:
    """Build the `current` and `previous` aggregates: `weight` summed over the last day and the day before.

    The current period has no upper bound. With `overlap`, a row exactly one day old counts in both.
    """
    fetch_date = col("fetch_date")
    boundary = moment(as_of - DAY)
    up_to_boundary = fetch_date <= boundary if overlap else fetch_date < boundary
    in_previous = (fetch_date >= moment(as_of - 2 * DAY)) & up_to_boundary
    return [
        F.sum(when(fetch_date >= boundary, weight)).alias("current"),
        F.sum(when(in_previous, weight)).alias("previous"),
    ]


def join_catalog(coin_metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join per-coin metrics to catalog labels, dropping unknown coins and coins without metrics."""
    return coin_labels(catalog).join(coin_metrics, "crypto_id")


def join_periods(
    coins: DataFrame,
    mentions: DataFrame,
    as_of: datetime,
    weight: Column,
    overlap: bool = True,
) -> DataFrame:
    """Left join `coins` to their `count_periods` aggregates, which are null for a period without values."""
    recent = filter_since(mentions, "fetch_date", as_of, 2 * DAY)
    period_totals = recent.groupBy("crypto_id").agg(
        *count_periods(as_of, weight, overlap)
    )
    return coins.join(period_totals, "crypto_id", "left")


def join_channels(
    coins: DataFrame,
    news: DataFrame,
    social: DataFrame,
    extra: Sequence[Column] = (),
    keys: Sequence[str] = ("crypto_id",),
) -> DataFrame:
    """Left join `coins` to the metrics of both channels, prefixed `news_` and `social_`.

    The metrics are `count`, `positive`, `negative` and `scored` (all 0 when there are no mentions),
    `sentiment_sum`, the `extra` aggregates and, for social, `total_comments` and `total_score`.
    Spark prunes any that the caller does not use.
    """
    common_aggs = [
        count("*").alias("count"),
        *count_polarity(),
        *sentiment_totals(),
        *extra,
    ]
    for channel, mentions, channel_aggs in (
        (NEWS, news, []),
        (SOCIAL, social, sum_engagement()),
    ):
        metrics = mentions.groupBy(*keys).agg(*common_aggs, *channel_aggs)
        prefixed_names = [f"{channel}_{name}" for name in metrics.columns[len(keys) :]]
        coins = coins.join(metrics.toDF(*keys, *prefixed_names), list(keys), "left")
    count_columns = ("count", "positive", "negative", "scored")
    return coins.fillna(
        0, [f"{channel}_{name}" for channel in CHANNELS for name in count_columns]
    )


def join_channels_in_period(
    coins: DataFrame,
    news: DataFrame,
    social: DataFrame,
    periods: Sequence[tuple[datetime, datetime]],
) -> DataFrame:
    """Apply `join_channels` per period, identified by `start_time` and `end_time` (both inclusive).

    All periods share one scan. Mentions are matched to periods using the day as the join key.
    """
    if not periods:
        raise ValueError("at least one period is needed")
    starts, ends = zip(*sorted(set(periods)))
    bounds = inline(
        arrays_zip(
            array(*map(moment, starts)).alias("start_time"),
            array(*map(moment, ends)).alias("end_time"),
        )
    )
    calendar = (
        coins.sparkSession.range(1, numPartitions=1)
        .select(bounds)
        .withColumn("_day", explode(sequence(day_of("start_time"), day_of("end_time"))))
    )

    def assign_periods(mentions: DataFrame) -> DataFrame:
        # `calendar` is small enough to broadcast: one row per day of each period.
        return filter_time_range(mentions, "fetch_date", min(starts), max(ends)).join(
            broadcast(calendar),
            expr(
                "to_date(fetch_date) = _day AND fetch_date BETWEEN start_time AND end_time"
            ),
        )

    keys = ("crypto_id", "start_time", "end_time")
    return join_channels(
        coins.select("*", bounds),
        assign_periods(news),
        assign_periods(social),
        keys=keys,
    )


def scale_by_join_fanout(metric: str, other_channel: str, wide: bool = False) -> Column:
    """Scale `metric` by the fan-out of joining each mention to every mention in the other channel.

    The product is exact: a `decimal(38,0)` if `wide`, otherwise a bigint that raises an error on overflow.
    """
    product = f"CAST({metric} AS DECIMAL(19, 0)) * CAST(greatest({other_channel}_count, 1) AS DECIMAL(18, 0))"
    if wide:
        return expr(product)
    error_message = f"'{metric} times the {other_channel} count exceeds 64 bits; ask for wide or corrected figures'"
    fits_bigint = f"({metric} IS NULL OR try_cast({product} AS BIGINT) IS NOT NULL)"
    return expr(
        f"IF({fits_bigint}, try_cast({product} AS BIGINT), raise_error({error_message}))"
    )


def count_old(cutoff: datetime) -> Column:
    """Build the `old` aggregate, which counts mentions fetched before `cutoff`.

    Pass it to `join_channels` before using `count_pairs` or `filter_either_channel_recent`.
    """
    return count_if(col("fetch_date") < moment(cutoff)).alias("old")


def count_pairs() -> Column:
    """Count a coin's (article, post) pairs in which at least one side is recent."""
    return expr(
        "CAST(news_count AS DECIMAL(19, 0)) * social_count"
        " - coalesce(CAST(news_old AS DECIMAL(19, 0)) * social_old, 0)"
    )


def filter_either_channel_recent(metrics: DataFrame) -> DataFrame:
    """Drop coins that have mentions in both channels but no recent mentions in either."""
    return metrics.filter(
        expr("news_count = 0 OR social_count = 0") | (count_pairs() > 0)
    )


def fill_missing_days(
    coins: DataFrame,
    daily_counts: DataFrame,
    date_spine: Column,
    keys: Sequence[str] = ("crypto_id",),
) -> DataFrame:
    """Expand `coins` to one row per `day` in the `date_spine` array, with 0 `mentions` for missing days."""
    calendar = coins.withColumn("day", explode(date_spine))
    return calendar.join(daily_counts, [*keys, "day"], "left").fillna(0, ["mentions"])


def collect_series(daily_counts: DataFrame) -> DataFrame:
    """Collect the output of `fill_missing_days` into a `mentions` array per key, oldest day first."""
    keys = [name for name in daily_counts.columns if name not in ("day", "mentions")]
    series = expr(
        "sort_array(collect_list(struct(day, mentions))).mentions AS mentions"
    )
    return daily_counts.groupBy(*keys).agg(series)
