"""Social reaction to news. Both reports scan one ordered timeline instead of joining posts to articles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from mentionlake.functions.measures import exact_mean
from mentionlake.operators.filters import filter_posts, filter_non_null_coin
from mentionlake.operators.ordered import as_of_join, add_running_aggregates


def news_reaction(news: DataFrame, social: DataFrame, hours: int = 6) -> DataFrame:
    """Compute post volume and mean sentiment for each article's coin in the `hours` before and after it.

    Both windows include their start and exclude their end. The metrics are differences of running totals,
    sampled at three window boundaries per article.
    """
    boundaries = (
        filter_non_null_coin(news)
        .filter("published_date IS NOT NULL")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS mark")
        .selectExpr(
            "crypto_id",
            f"published_date + mark * INTERVAL {int(hours)} HOURS AS time",
            "0 AS posted",
            "id",
            "mark",
        )
    )
    posts = (
        filter_non_null_coin(social)
        .filter("created_at IS NOT NULL")
        .selectExpr(
            "crypto_id",
            "created_at AS time",
            "1 AS posted",
            "id",
            "sentiment_score",
            "int(sentiment_score IS NOT NULL) AS is_scored",
        )
    )
    running_totals = add_running_aggregates(
        boundaries.unionByName(posts, allowMissingColumns=True),
        ["crypto_id"],
        ["time", "posted", "id"],
        sums={"posts": "posted", "scored": "is_scored", "tone": "sentiment_score"},
    )

    def window_delta(total_col: str, start: int):
        return expr(
            f"sum(CASE mark WHEN {start} THEN -{total_col} WHEN {start + 1} THEN {total_col} END)"
        )

    window_starts = {"before": -1, "after": 0}
    return (
        running_totals.filter("mark IS NOT NULL")
        .groupBy(col("id").alias("news_id"), "crypto_id")
        .agg(
            *(
                window_delta("posts", start).alias(f"posts_{name}")
                for name, start in window_starts.items()
            ),
            *(
                exact_mean(
                    window_delta("tone", start), window_delta("scored", start)
                ).alias(f"sentiment_{name}")
                for name, start in window_starts.items()
            ),
        )
    )


def latest_news_before_post(
    news: DataFrame, social: DataFrame, hours: int = 24
) -> DataFrame:
    """As-of join each post to the latest article on the same coin within the preceding `hours`, if any."""
    has_join_keys = "crypto_id IS NOT NULL AND time IS NOT NULL"
    posts = filter_posts(social).selectExpr(
        "id AS social_id", "crypto_id", "created_at AS time"
    )
    articles = news.selectExpr(
        "crypto_id", "published_date AS time", "id", "sentiment_score"
    )
    within_tolerance = f"time - match.time <= INTERVAL {int(hours)} HOURS"
    return (
        as_of_join(
            posts.filter(has_join_keys),
            articles.filter(has_join_keys),
            "crypto_id",
            "time",
        )
        .withColumn("match", expr(f"IF({within_tolerance}, match, NULL)"))
        .unionByName(posts.filter(f"NOT ({has_join_keys})"), allowMissingColumns=True)
        .selectExpr(
            "social_id",
            "match.id AS news_id",
            "match.sentiment_score AS news_sentiment",
            "bigint(time - match.time) AS age_seconds",
        )
    )
