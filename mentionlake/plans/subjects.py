"""Text analysis of mentions: coin detection, co-occurrence, trending terms and duplicate headlines."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    desc,
    explode,
    sort_array,
)

from mentionlake.functions.text import (
    MIN_WORD_LENGTH,
    TERM_PATTERN,
    concat_null_as_empty,
    extract_lowercase_terms,
    wording,
)
from mentionlake.functions.times import moment
from mentionlake.operators.channels import union_channels
from mentionlake.operators.coin_names import find_coin_occurrences
from mentionlake.operators.filters import filter_since, filter_non_null_coin
from mentionlake.operators.ranking import top_k_per_group
from mentionlake.scratch import materialize

_WEEK = timedelta(days=7)


def detect_coins(catalog: DataFrame, news: DataFrame, social: DataFrame) -> DataFrame:
    """Return one row per mention and coin found in its text; `searched` flags the mention's own coin."""
    occurrences = find_coin_occurrences(
        union_channels(news, social),
        ["channel", "id", "crypto_id"],
        concat_null_as_empty(" ", "title", "content"),
        catalog,
    )
    return occurrences.groupBy("channel", "id", F.expr("named_id AS crypto_id")).agg(
        F.expr("bool_or(by_name) AS by_name"),
        F.expr("bool_or(by_symbol) AS by_symbol"),
        F.expr("bool_or(crypto_id <=> named_id) AS searched"),
    )


def coin_comentions(
    catalog: DataFrame, social: DataFrame, min_cooccurrences: int = 2
) -> DataFrame:
    """Compute the co-occurrence count and `lift` for pairs of coins named in the same post.

    Posts are pre-aggregated by coin set, so each distinct set is exploded into pairs only once.
    The set size is bounded by the catalog size.
    """
    occurrences = find_coin_occurrences(
        social, ["id"], concat_null_as_empty(" ", "title", "content"), catalog
    )
    coin_sets = materialize(
        occurrences.groupBy("id")
        .agg(sort_array(collect_set("named_id")).alias("coins"))
        .groupBy("coins")
        .agg(count("*").alias("posts"))
    )
    exploded = coin_sets.selectExpr("*", "posexplode(coins) AS (place, coin_a)")
    coin_counts = exploded.groupBy("coin_a").agg(F.sum("posts").alias("rows_a"))
    pair_counts = (
        exploded.selectExpr(
            "*", "explode(slice(coins, place + 2, size(coins))) AS coin_b"
        )
        .groupBy("coin_a", "coin_b")
        .agg(F.sum("posts").alias("together"))
        .filter(f"together >= {int(min_cooccurrences)}")
    )
    total_posts = social.agg(count("*")).scalar()
    return (
        pair_counts.join(coin_counts, "coin_a")
        .join(coin_counts.toDF("coin_b", "rows_b"), "coin_b")
        .select("coin_a", "coin_b", "together", "rows_a", "rows_b")
        .withColumn(
            "lift",
            F.expr("double(together)")
            * total_posts
            / F.expr("double(rows_a) * rows_b"),
        )
    )


def trending_terms(
    news: DataFrame, social: DataFrame, as_of: datetime, k: int = 5
) -> DataFrame:
    """Return the top `k` headline and title terms per coin by week-over-week growth."""
    recent_mentions = filter_since(
        filter_non_null_coin(union_channels(news, social)),
        "fetch_date",
        as_of,
        2 * _WEEK,
    )
    occurrences = recent_mentions.select(
        "crypto_id",
        (col("fetch_date") >= moment(as_of - _WEEK)).alias("recent"),
        explode(
            array_distinct(extract_lowercase_terms("title", MIN_WORD_LENGTH))
        ).alias("term"),
    )
    rising_terms = (
        occurrences.groupBy("crypto_id", "term")
        .agg(
            F.expr("count_if(recent) AS this_week"),
            F.expr("count_if(NOT recent) AS last_week"),
        )
        .filter("this_week >= 2 AND this_week > last_week")
        .withColumn("growth", F.expr("(this_week + 1) / (last_week + 1)"))
    )
    top_terms = top_k_per_group(
        rising_terms, ["crypto_id"], [desc("growth"), desc("this_week"), "term"], k
    )
    return top_terms.select(
        "crypto_id", "position", "term", "this_week", "last_week", "growth"
    )


def syndicated_headlines(news: DataFrame) -> DataFrame:
    """Find duplicate stories by normalized headline and identify the earliest published copy of each."""
    agg_exprs = {
        "copies": "count(*)",
        "articles": "count(DISTINCT article_id)",
        # The set is no larger than the catalog, and a second distinct count would triple the shuffle.
        "coins": "bigint(size(collect_set(crypto_id)))",
        "first_id": "min_by(id, struct(published_date IS NULL, published_date, id))",
        "first_published": "min(published_date)",
        "last_published": "max(published_date)",
    }
    return (
        news.filter(col("headline").rlike(TERM_PATTERN))
        .groupBy(wording("headline").alias("story"))
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
        .filter("copies > 1")
    )
