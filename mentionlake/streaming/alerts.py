"""Detect events in the mention streams and append each to its sink exactly once.

Lead changes and sentiment flips are order-dependent, so their input must arrive in `fetch_date` order.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lag, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from mentionlake.functions.measures import exact_mean, sentiment_totals
from mentionlake.functions.text import links
from mentionlake.functions.times import day_of
from mentionlake.operators.filters import (
    filter_time_range,
    filter_posts,
    filter_non_null_coin,
)
from mentionlake.operators.ordered import add_running_aggregates
from mentionlake.operators.skew import balanced_join, lookup_join
from mentionlake.schemas import NEWS, SOCIAL
from mentionlake.scratch import materialize_and_measure
from mentionlake.sources.table import Table
from mentionlake.streaming.sinks import foreach_batch, upsert_into

LEAD_CHANGES_SCHEMA = (
    "id bigint, crypto_id bigint, fetch_date timestamp_ntz, score int, previous_id bigint,"
    " previous_score int"
)
DAILY_SENTIMENT_SCHEMA = (
    "crypto_id bigint, fetch_day date, sentiment_sum decimal(25,4), scored bigint"
)
SENTIMENT_FLIPS_SCHEMA = (
    "crypto_id bigint, fetch_day date, mood string, previous_day date, mentions bigint,"
    " avg_sentiment double"
)
SEEN_URLS_SCHEMA = "channel string, id bigint, fetch_date timestamp_ntz, url string, crypto_id bigint, score int"
SHARES_SCHEMA = (
    "news_id bigint, social_id bigint, url string, crypto_id bigint, score int"
)

# Days with fewer scored posts than this get no sentiment label.
MIN_POSTS_FOR_SENTIMENT = 3


def _detect_lead_changes(posts: DataFrame, previous_changes: DataFrame) -> DataFrame:
    leaders = previous_changes.groupBy("crypto_id").agg(
        expr("max(struct(score, id)) AS leader")
    )
    # Break score ties in favor of the earliest post.
    rank_key = "struct(score, TIMESTAMP_NTZ '1970-01-01' - fetch_date AS age, ~id AS reversed_id)"
    candidates = (
        lookup_join(posts, leaders, ["crypto_id"], "left")
        .filter("leader IS NULL OR score > leader.score")
        .withColumn("claim", expr(rank_key))
    )
    return (
        add_running_aggregates(
            candidates, ["crypto_id"], ["fetch_date", "id"], maxima={"best": "claim"}
        )
        .filter("best IS NULL OR score > best.score")
        .selectExpr(
            *posts.columns,
            "coalesce(~best.reversed_id, leader.id) AS previous_id",
            "coalesce(best.score, leader.score) AS previous_score",
        )
    )


def stream_top_post(
    social: DataFrame, sink: Table, checkpoint: str
) -> DataStreamWriter:
    """Emit each post that sets a new top score for its coin, along with the previous top post.

    The current top posts are read from the sink, which is the job's only state.
    """
    posts = (
        filter_non_null_coin(filter_posts(social))
        .filter("score IS NOT NULL")
        .select("id", "crypto_id", "fetch_date", "score")
    )
    return foreach_batch(
        posts,
        checkpoint,
        lambda df, load_name: sink.append(
            _detect_lead_changes(df, sink.read()), load_name
        ),
    )


def append_sentiment_flips(
    daily: Table, sink: Table, include_latest_day: bool = False
) -> None:
    """Append the sentiment flips that are not already in the sink.

    The latest day may still be receiving posts. Include it once the stream has ended.
    """
    daily_df = daily.read()
    if not include_latest_day:
        latest_day = daily_df.selectExpr("max(fetch_day) AS latest").scalar()
        daily_df = daily_df.filter(col("fetch_day") < latest_day)
    coin_window = Window.partitionBy("crypto_id").orderBy("fetch_day")
    flips = (
        daily_df.filter(f"scored >= {MIN_POSTS_FOR_SENTIMENT}")
        .withColumn("mood", expr("IF(sentiment_sum >= 0, 'positive', 'negative')"))
        .withColumn("previous", lag(struct("fetch_day", "mood")).over(coin_window))
        .filter("mood <> previous.mood")
        .select(
            "crypto_id",
            "fetch_day",
            "mood",
            expr("previous.fetch_day AS previous_day"),
            expr("scored AS mentions"),
            exact_mean("sentiment_sum", "scored").alias("avg_sentiment"),
        )
    )
    sink.append(flips.join(sink.read(), ["crypto_id", "fetch_day"], "left_anti"))


def stream_sentiment_flips(
    social: DataFrame, daily: Table, sink: Table, checkpoint: str
) -> DataStreamWriter:
    """Alert when a coin's sentiment label for a completed day differs from its previous labeled day."""
    daily_totals = (
        filter_non_null_coin(social)
        .groupBy("crypto_id", day_of("fetch_date").alias("fetch_day"))
        .agg(*sentiment_totals())
    )
    keys = ["crypto_id", "fetch_day"]
    return upsert_into(
        daily_totals,
        daily,
        keys,
        checkpoint,
        lambda: append_sentiment_flips(daily, sink),
    )


def _join_article_shares(
    links_df: DataFrame, articles_df: DataFrame, hours: int
) -> DataFrame:
    """Join social rows in `links_df` to news rows in `articles_df` on URL, within `hours` of each other."""
    articles = articles_df.filter(f"channel = '{NEWS}'").selectExpr(
        "url", "id AS news_id", "crypto_id", "fetch_date AS article_time"
    )
    social_links = links_df.filter(f"channel = '{SOCIAL}'").selectExpr(
        "url", "id AS social_id", "score", "fetch_date"
    )
    return balanced_join(social_links, articles, ["url"]).filter(
        f"abs(fetch_date - article_time) <= INTERVAL {hours} HOURS"
    )


def stream_article_shares(
    news: DataFrame,
    social: DataFrame,
    seen: Table,
    sink: Table,
    checkpoint: str,
    hours: int = 48,
) -> DataStreamWriter:
    """Append each post that links to an article fetched within `hours` of it, in either arrival order.

    Articles and links are buffered in the day-partitioned state table `seen`, and each batch reads
    only the partitions in its join window. Unlike a watermarked stream-stream join, this never
    drops late data and can salt just the skewed URLs.
    """
    articles = news.selectExpr(
        f"'{NEWS}' AS channel", "id", "fetch_date", "url", "crypto_id"
    )
    social_links = social.filter(col("content").contains("https://")).select(
        lit(SOCIAL).alias("channel"),
        "id",
        "fetch_date",
        explode(links("content", strip_query=True)).alias("url"),
        "score",
    )
    tolerance = timedelta(hours=hours)

    def join_batch(batch_df: DataFrame, load_name: str) -> None:
        new_df, time_range = materialize_and_measure(
            batch_df, expr("(min(fetch_date), max(fetch_date))")
        )
        start, end = time_range
        if start is None:
            return
        seen_df = filter_time_range(
            seen.read(), "fetch_date", start - tolerance, end + tolerance
        ).drop("fetch_day")
        new_link_shares = _join_article_shares(
            new_df, seen_df.unionByName(new_df), hours
        )
        # Write to the sink before `seen`, so a retried sink write never finds its own batch in the state.
        sink.append(
            new_link_shares.unionByName(_join_article_shares(seen_df, new_df, hours)),
            load_name,
        )
        seen.append(new_df, load_name)

    url_events = articles.unionByName(social_links, allowMissingColumns=True).filter(
        "url IS NOT NULL"
    )
    return foreach_batch(url_events, checkpoint, join_batch)
