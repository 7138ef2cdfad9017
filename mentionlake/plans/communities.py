"""Per-coin reports on top posts, communities and author activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    isnotnull,
    lower,
)

from mentionlake.functions.measures import mean_sentiment, ratio, sum_engagement
from mentionlake.functions.text import author_or_null
from mentionlake.functions.times import time_bucket
from mentionlake.operators.filters import filter_posts, filter_non_null_coin
from mentionlake.operators.ranking import top_k_per_group
from mentionlake.operators.sessions import aggregate_time_slots, label_sessions
from mentionlake.operators.skew import salted_join
from mentionlake.scratch import materialize


def top_posts_per_coin(social: DataFrame, k: int = 3) -> DataFrame:
    """Return each coin's `k` highest-scoring posts. Null scores rank last."""
    order_by = [desc_nulls_last("score"), "id"]
    top_posts = top_k_per_group(
        filter_non_null_coin(filter_posts(social)), ["crypto_id"], order_by, k
    )
    return top_posts.select("crypto_id", "position", "id", "url", "title", "score")


def community_leaderboard(social: DataFrame, k: int = 5) -> DataFrame:
    """Return each coin's top `k` communities by mention count.

    Includes each community's share of mentions, distinct authors, engagement and mean sentiment.
    """
    communities = materialize(
        filter_non_null_coin(social)
        .filter("subreddit IS NOT NULL")
        .groupBy("crypto_id", lower("subreddit").alias("community"))
        .agg(
            count("*").alias("mentions"),
            count_distinct(author_or_null()).alias("authors"),
            *sum_engagement(),
            mean_sentiment().alias("avg_sentiment"),
        )
    )
    totals = communities.groupBy("crypto_id").agg(
        F.sum("mentions").alias("all_mentions")
    )
    top_communities = top_k_per_group(
        communities, ["crypto_id"], [desc("mentions"), "community"], k
    )
    return top_communities.join(totals, "crypto_id").select(
        "crypto_id",
        "position",
        "community",
        "mentions",
        ratio("mentions", "all_mentions").alias("share"),
        "authors",
        "total_score",
        "total_comments",
        "avg_sentiment",
    )


def author_bursts(
    social: DataFrame, gap: timedelta = timedelta(minutes=10), min_posts: int = 3
) -> DataFrame:
    """Find sessions of at least `min_posts` posts per author and coin, with inactivity timeout `gap`."""
    keys = ["author", "crypto_id"]
    posts = (
        filter_non_null_coin(social)
        .filter(isnotnull(author_or_null()) & isnotnull("created_at"))
        .select(*keys, "id", "created_at", "subreddit", "sentiment_score")
    )
    slots = aggregate_time_slots(
        posts, keys, "created_at", gap, count("*").alias("posts")
    )
    burst_slots = (
        label_sessions(slots, keys, gap)
        .withColumn(
            "posts", F.sum("posts").over(Window.partitionBy(*keys, "session_start"))
        )
        .filter(f"posts >= {int(min_posts)}")
        .selectExpr(*keys, "slot", "session_start AS started_at")
    )
    bucketed_posts = posts.withColumn("slot", time_bucket("created_at", gap))
    return (
        salted_join(bucketed_posts, burst_slots, [*keys, "slot"])
        .groupBy(*keys, "started_at")
        .agg(
            F.max("created_at").alias("ended_at"),
            count("*").alias("posts"),
            count_distinct(lower("subreddit")).alias("communities"),
            mean_sentiment().alias("avg_sentiment"),
        )
    )
