"""Mention volume per coin over time."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    expr,
    grouping_id,
    lead,
    lit,
    posexplode,
    rank,
    size,
    struct,
    unix_date,
    zeroifnull,
    zip_with,
)

from mentionlake.functions.measures import (
    count_polarity,
    exact_mean,
    mean_sentiment,
    ratio,
    sentiment_totals,
)
from mentionlake.functions.text import author_or_null
from mentionlake.functions.times import day_of, date_range, moment, week_start
from mentionlake.operators.channels import (
    coin_channels,
    count_daily,
    fill_missing_days,
    union_channels,
)
from mentionlake.operators.filters import filter_non_null_coin
from mentionlake.schemas import CHANNELS

_MENTION_COUNT_EXPR = "count(*) AS mentions"


def _filter_by_event_date(
    mentions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    end_exclusive = last_day + timedelta(days=1)
    return mentions.filter(
        f"event_time >= TIMESTAMP_NTZ '{first_day}' AND event_time < TIMESTAMP_NTZ '{end_exclusive}'"
    ).withColumn("day", day_of("event_time"))


def daily_coin_series(
    catalog: DataFrame,
    news: DataFrame,
    social: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute mention count and mean sentiment per coin, channel and publication day, including empty days.

    The `_7d` columns cover the current day and the six before it, with all mentions weighted equally.
    """
    lookback_start = first_day - timedelta(days=6)
    keys = ("crypto_id", "channel")
    daily = (
        _filter_by_event_date(union_channels(news, social), lookback_start, last_day)
        .groupBy(*keys, "day")
        .agg(expr(_MENTION_COUNT_EXPR), *sentiment_totals())
    )
    window_7d = Window.partitionBy(*keys).orderBy("day").rowsBetween(-6, 0)
    series = fill_missing_days(
        coin_channels(catalog), daily, date_range(lookback_start, last_day), keys
    ).select(
        *keys,
        col("day").alias("event_day"),
        "mentions",
        exact_mean("sentiment_sum", "scored").alias("avg_sentiment"),
        F.sum("mentions").over(window_7d).alias("mentions_7d"),
        exact_mean(
            F.sum("sentiment_sum").over(window_7d), F.sum("scored").over(window_7d)
        ).alias("avg_sentiment_7d"),
    )
    return series.filter(f"event_day >= DATE '{first_day}'")


def mention_rollup(news: DataFrame, social: DataFrame) -> DataFrame:
    """Roll up mentions, polarity and distinct authors by channel, coin and fetch week, with a grand total.

    `depth` is the number of grouping columns in use. At each depth, an author is counted only in the
    first subgroup they appear in, which turns all four distinct counts into plain sums.
    """
    rollup_cols = ("channel", "crypto_id", "week_start")
    sum_cols = ("mentions", "positive", "negative")
    per_author = (
        union_channels(news, social)
        .withColumns(
            {"week_start": week_start("fetch_date"), "author": author_or_null()}
        )
        .groupBy(*rollup_cols, "author")
        .agg(expr(_MENTION_COUNT_EXPR), *count_polarity(), *sentiment_totals())
    )
    previous_group = F.lag(struct("channel", "crypto_id")).over(
        Window.partitionBy("author").orderBy(*rollup_cols)
    )
    first_row_conditions = (
        "previous IS NULL",
        "NOT previous.channel <=> channel",
        "NOT previous <=> struct(channel, crypto_id)",
        "true",
    )
    author_counts = array(
        *(
            expr(f"count(IF({is_first}, author, NULL))")
            for is_first in first_row_conditions
        )
    )
    return (
        per_author.withColumn("previous", previous_group)
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            *(F.sum(name).alias(name) for name in sum_cols),
            exact_mean(F.sum("sentiment_sum"), F.sum("scored")).alias("avg_sentiment"),
            author_counts.alias("authors"),
        )
        .filter("mentions > 0")
        .selectExpr(
            "depth",
            *rollup_cols,
            *sum_cols,
            "avg_sentiment",
            "authors[depth] AS authors",
        )
    )


def share_of_voice(news: DataFrame, social: DataFrame) -> DataFrame:
    """Compute each coin's share of mentions per fetch day, its rank, and its day-over-day rank gain."""
    daily = count_daily(
        filter_non_null_coin(union_channels(news, social)), "fetch_date"
    )
    day_window = Window.partitionBy("day")
    ranked = daily.select(
        "crypto_id",
        col("day").alias("fetch_day"),
        "mentions",
        ratio("mentions", F.sum("mentions").over(day_window)).alias("share"),
        rank().over(day_window.orderBy(desc("mentions"))).alias("day_rank"),
    )
    prev_day_window = (
        Window.partitionBy("crypto_id")
        .orderBy(unix_date("fetch_day"))
        .rangeBetween(-1, -1)
    )
    return ranked.withColumn(
        "rank_gain", F.max("day_rank").over(prev_day_window) - col("day_rank")
    )


def coverage_gaps(
    catalog: DataFrame,
    news: DataFrame,
    social: DataFrame,
    first_day: date,
    as_of: datetime,
    stale_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Find the longest run of days without a fetch per coin and channel, and flag stale data.

    The range runs from `first_day` through the date of `as_of`; on a tie, the earliest gap is reported.
    """
    last_day = as_of.date()
    keys = ["crypto_id", "channel"]
    coverage = (
        union_channels(news, social)
        .groupBy(*keys, day_of("fetch_date").alias("day"))
        .agg(F.max("fetch_date").alias("last_fetch"))
        .groupBy(*keys)
        .agg(
            expr(
                f"sort_array(collect_list(day) FILTER (WHERE day BETWEEN '{first_day}' AND '{last_day}'))"
            ).alias("days"),
            F.max("last_fetch").alias("last_fetch"),
        )
    )
    # Gaps lie between consecutive covered days. Sentinel dates capture gaps at either end of the range.
    gaps = zip_with(
        expr(f"array_prepend(days, date_sub(DATE '{first_day}', 1))"),
        expr(f"array_append(days, date_add(DATE '{last_day}', 1))"),
        lambda prev_day, next_day: struct(
            (1 - datediff(next_day, prev_day)).alias("minus_length"),
            date_add(prev_day, 1).alias("start"),
        ),
    )
    is_fresh = col("last_fetch") >= moment(as_of - stale_after)
    return (
        coin_channels(catalog)
        .join(coverage, keys, "left")
        .withColumn("days", expr("coalesce(days, array())"))
        .withColumn("gap", array_min(gaps))
        .select(
            *keys,
            size("days").alias("covered_days"),
            expr("-gap.minus_length AS longest_gap_days"),
            expr("IF(gap.minus_length < 0, gap.start, NULL) AS gap_start"),
            "last_fetch",
            coalesce(~is_fresh, lit(True)).alias("is_stale"),
        )
    )


def mention_spikes(
    social: DataFrame, first_day: date, min_mentions: int = 5, factor: int = 3
) -> DataFrame:
    """Find days from `first_day` on when a coin's post count reaches `factor` times its prior 7-day mean.

    `top_id` is the highest-scoring mention of the day.
    """
    lookback_start = first_day - timedelta(days=7)
    daily = (
        filter_non_null_coin(social)
        .filter(f"created_at >= TIMESTAMP_NTZ '{lookback_start}'")
        .groupBy("crypto_id", day_of("created_at").alias("event_day"))
        .agg(
            expr(_MENTION_COUNT_EXPR),
            mean_sentiment().alias("avg_sentiment"),
            expr("max_by(id, struct(score, ~id)) AS top_id"),
        )
    )
    prev_week_window = (
        Window.partitionBy("crypto_id")
        .orderBy(unix_date("event_day"))
        .rangeBetween(-7, -1)
    )
    return (
        daily.withColumn(
            "week_before", zeroifnull(F.sum("mentions").over(prev_week_window))
        )
        .filter(f"event_day >= DATE '{first_day}' AND mentions >= {min_mentions}")
        .filter(f"7 * mentions >= {factor} * week_before")
        .selectExpr(
            "crypto_id",
            "event_day",
            "mentions",
            "week_before / 7 AS baseline",
            "avg_sentiment",
            "top_id",
        )
    )


def news_social_lead_lag(
    catalog: DataFrame,
    news: DataFrame,
    social: DataFrame,
    first_day: date,
    last_day: date,
    max_lag: int = 3,
) -> DataFrame:
    """Correlate daily article counts with post counts `lag_days` later, per coin and lag.

    A peak at a positive lag means that news leads social activity.
    """
    daily = (
        _filter_by_event_date(union_channels(news, social), first_day, last_day)
        .groupBy("crypto_id", "day")
        .agg(
            expr(_MENTION_COUNT_EXPR),
            *(expr(f"count_if(channel = '{c}') AS {c}") for c in CHANNELS),
        )
    )
    series = fill_missing_days(
        catalog.select("crypto_id"), daily, date_range(first_day, last_day)
    ).fillna(0)
    coin_window = Window.partitionBy("crypto_id").orderBy("day")
    shifted = [
        lead("social", lag).over(coin_window) for lag in range(-max_lag, max_lag + 1)
    ]
    pairs = series.withColumn("shifted", array(*shifted)).select(
        "crypto_id", "news", posexplode("shifted").alias("shift", "later")
    )

    # Exact decimal sums distinguish a constant series from a nearly constant one, in any summation order.
    def scaled_covar(a: str, b: str) -> str:
        return f"double(count(y) * sum({a} * {b}) - sum({a}) * sum({b}))"

    pearson = f"try_divide({scaled_covar('x', 'y')}, sqrt({scaled_covar('x', 'x')} * {scaled_covar('y', 'y')}))"
    return (
        pairs.selectExpr(
            "crypto_id",
            f"shift - {max_lag} AS lag_days",
            "CAST(IF(later IS NULL, NULL, news) AS DECIMAL(13, 0)) AS x",
            "CAST(later AS DECIMAL(13, 0)) AS y",
        )
        .groupBy("crypto_id", "lag_days")
        .agg(expr("int(count(y)) AS pairs"), expr(f"{pearson} AS correlation"))
        .withColumn("correlation", expr("IF(abs(correlation) < 1e-9, 0, correlation)"))
    )
