"""The seven dashboard panels.

With `compat=True`, a panel reproduces the legacy dashboard's metrics, including their quirks. Most
notably, counts are inflated by join fan-out, as if each article were joined to each post of its coin.
The fan-out is computed by multiplying counts, without building the pairs. `compat=False` returns
corrected metrics. A product that overflows 64 bits raises an error, unless `wide` is set to compute
the products as `decimal(38,0)`.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, zeroifnull

from mentionlake.functions.measures import percent_change, sentiment_flag
from mentionlake.functions.times import date_spine
from mentionlake.operators.channels import (
    coin_labels,
    collect_series,
    count_by_entity,
    count_daily,
    count_old,
    count_pairs,
    count_periods,
    count_rows,
    filter_either_channel_recent,
    fill_missing_days,
    join_catalog,
    join_channels,
    join_periods,
    scale_by_join_fanout,
    union_channels,
)
from mentionlake.operators.filters import filter_posts, filter_since
from mentionlake.operators.ranking import (
    first_entities,
    sort_by_name,
    top_entities,
    top_row,
)
from mentionlake.plans.tallies import aggregate_per_coin
from mentionlake.schemas import NEWS, SOCIAL

_ENTRY_COLUMNS = ("position", "crypto_id", "crypto_name", "symbol")
_OTHER_CHANNEL = {NEWS: SOCIAL, SOCIAL: NEWS}


def totals(
    news: DataFrame, social: DataFrame, as_of: datetime, hours: int = 24
) -> DataFrame:
    """Return a single row with each channel's count of mentions fetched in the last `hours`."""
    mentions = union_channels(news, social)
    return count_rows(
        filter_since(mentions, "fetch_date", as_of, timedelta(hours=hours))
    )


def top_post(social: DataFrame, compat: bool = True) -> DataFrame:
    """Return the id and URL of the all-time top-scoring post. With `compat`, null scores rank first."""
    posts = filter_posts(social).select("id", "url", "score")
    return top_row(posts, "score", nulls_first=compat).drop("score")


def top_movers(
    catalog: DataFrame,
    social: DataFrame,
    as_of: datetime,
    k: int | None = 3,
    compat: bool = True,
) -> DataFrame:
    """Return the top `k` coins by day-over-day percent change in total social score.

    With `compat`, a drop to no activity is reported as 0, a negative baseline flips the sign, and a
    post exactly one day old counts on both days. Without it, both days' sums are also returned.
    """
    scores = join_periods(
        coin_labels(catalog), social, as_of, col("score"), overlap=compat
    )
    return _rank_movers(scores, k, compat)


def _rank_movers(scores: DataFrame, k: int | None, compat: bool) -> DataFrame:
    if not compat:
        scores = scores.fillna(0, ["current", "previous"])
    change = percent_change("current", "previous", signed_base=compat)
    score_cols = (
        () if compat else ("current AS current_score", "previous AS previous_score")
    )
    ranked = top_entities(scores.withColumn("change", change), "change", k)
    return ranked.selectExpr(*_ENTRY_COLUMNS, *score_cols, "change")


def news_counts(
    catalog: DataFrame,
    news: DataFrame,
    as_of: datetime,
    days: int = 7,
    k: int | None = 3,
) -> DataFrame:
    """Return the top `k` coins by article count in the last `days`, excluding coins with none."""
    counts = count_by_entity(
        filter_since(news, "fetch_date", as_of, timedelta(days=days)), "news_count"
    )
    return top_entities(join_catalog(counts, catalog), "news_count", k)


def media_sentiments(
    catalog: DataFrame,
    news: DataFrame,
    social: DataFrame,
    as_of: datetime,
    hours: int = 24,
    k: int | None = 3,
    compat: bool = True,
    wide: bool = False,
) -> DataFrame:
    """Count positive and negative mentions per channel for the `k` most discussed coins.

    With `compat`, coins are ranked by the number of article-post pairs in which either side is
    recent, and the counts are all-time and inflated by join fan-out. Without it, both the ranking
    and the counts use mentions from the last `hours`, whose total is returned as `mention_count`.
    """
    lookback = timedelta(hours=hours)
    coins = coin_labels(catalog)
    if compat:
        metrics = join_channels(
            coins, news, social, extra=[count_old(as_of - lookback)]
        )
    else:
        metrics = join_channels(
            coins,
            *(filter_since(df, "fetch_date", as_of, lookback) for df in (news, social)),
        )
    return _rank_most_discussed(metrics, k, compat, wide)


def _rank_most_discussed(
    metrics: DataFrame, k: int | None, compat: bool, wide: bool
) -> DataFrame:
    if compat:
        ranked = top_entities(filter_either_channel_recent(metrics), count_pairs(), k)
        ranking_cols = ()
    else:
        metrics = metrics.withColumn("mention_count", expr("news_count + social_count"))
        ranked = top_entities(metrics, "mention_count", k)
        ranking_cols = ("mention_count",)
    sentiment_counts = [
        (
            scale_by_join_fanout(f"{channel}_{polarity}", other, wide)
            if compat
            else col(f"{channel}_{polarity}")
        ).alias(f"{polarity}_{channel}_sentiment_count")
        for channel, other in _OTHER_CHANNEL.items()
        for polarity in ("positive", "negative")
    ]
    return ranked.select(*_ENTRY_COLUMNS, *ranking_cols, *sentiment_counts)


def social_series(
    catalog: DataFrame,
    social: DataFrame,
    as_of: datetime,
    days: int = 7,
    k: int | None = 3,
) -> DataFrame:
    """Return daily post counts over the last `days` calendar days for the first `k` coins."""
    coins = coin_labels(catalog if k is None else first_entities(catalog, k))
    midnight = datetime.combine(as_of.date(), time())
    recent_posts = filter_since(
        social, "created_at", midnight, timedelta(days=days - 1)
    )
    if k is not None:
        recent_posts = recent_posts.join(broadcast(coins), "crypto_id", "left_semi")
    daily_counts = fill_missing_days(
        coins, count_daily(recent_posts, "created_at"), date_spine(as_of, days)
    )
    return collect_series(daily_counts)


def summary(
    catalog: DataFrame,
    news: DataFrame,
    social: DataFrame,
    as_of: datetime,
    compat: bool = True,
    wide: bool = False,
) -> DataFrame:
    """Return each coin's daily change in posts, plus all-time volume and a sentiment flag per channel.

    With `compat`, volumes are inflated by join fan-out and a post exactly one day old counts on
    both days.
    """
    period_counts = count_periods(as_of, lit(1), overlap=compat)
    return _build_overview(
        join_channels(coin_labels(catalog), news, social, extra=period_counts),
        compat,
        wide,
    )


def _build_overview(metrics: DataFrame, compat: bool, wide: bool) -> DataFrame:
    volumes = [
        (
            scale_by_join_fanout(
                f"{channel}_count", _OTHER_CHANNEL[channel], wide
            ).alias(f"{channel}_count")
            if compat
            else f"{channel}_count"
        )
        for channel in (SOCIAL, NEWS)
    ]
    overview = metrics.select(
        *_ENTRY_COLUMNS[1:],
        percent_change(zeroifnull("social_current"), "social_previous").alias("change"),
        *volumes,
        sentiment_flag("social_sentiment_sum").alias("social_sentiment_score"),
        sentiment_flag("news_sentiment_sum").alias("news_sentiment_score"),
    )
    return sort_by_name(overview)


def build_panels(
    catalog: DataFrame,
    aggregates: DataFrame,
    posts: DataFrame,
    as_of: datetime,
    compat: bool = True,
    k: int = 3,
) -> dict[str, DataFrame]:
    """Build all panels from precomputed aggregates, keyed by name and using `wide=True`.

    `aggregates` holds the cumulative and trailing-window aggregates as of the same point in time.
    `posts` must contain the top post.
    """
    metrics = aggregate_per_coin(coin_labels(catalog), aggregates)
    if compat:
        window_cols = {
            f"{c}_old": expr(f"{c}_count - {c}_recent_count") for c in _OTHER_CHANNEL
        }
    else:
        metric_names = ("count", "positive", "negative")
        window_cols = {
            f"{c}_{name}": col(f"{c}_recent_{name}")
            for c in _OTHER_CHANNEL
            for name in metric_names
        }
    recent_totals = (
        f"zeroifnull(sum(recent_count) FILTER (WHERE channel = '{c}')) AS {c}_count"
        for c in _OTHER_CHANNEL
    )
    scores = metrics.withColumns(
        {name: col(f"social_{name}_score") for name in ("current", "previous")}
    )
    weekly_news = metrics.filter("news_week > 0").selectExpr(
        *_ENTRY_COLUMNS[1:], "news_week AS news_count"
    )
    daily_counts = (
        aggregates.filter("day IS NOT NULL")
        .groupBy("crypto_id", "day")
        .agg(F.sum("count").alias("mentions"))
    )
    series_coins = coin_labels(first_entities(catalog, k))
    return {
        "totals": aggregates.selectExpr(*recent_totals),
        "top_post": top_post(posts, compat),
        "top_movers": _rank_movers(scores, k, compat),
        "news_counts": top_entities(weekly_news, "news_count", k),
        "media_sentiments": _rank_most_discussed(
            metrics.withColumns(window_cols), k, compat, wide=True
        ),
        "social_series": collect_series(
            fill_missing_days(series_coins, daily_counts, date_spine(as_of, 7))
        ),
        "summary": _build_overview(metrics, compat, wide=True),
    }
