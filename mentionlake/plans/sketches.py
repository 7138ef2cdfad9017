"""Approximate aggregations using mergeable sketches, for metrics whose exact values need a large shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    isnotnull,
    least,
    lower,
    percentile_approx,
    struct,
    theta_sketch_agg,
    xxhash64,
)

from mentionlake.functions.text import (
    MIN_WORD_LENGTH,
    concat_null_as_empty,
    author_or_null,
    terms,
)
from mentionlake.functions.times import day_of, week_start
from mentionlake.operators.channels import union_channels
from mentionlake.operators.filters import filter_posts, filter_non_null_coin
from mentionlake.operators.ordered import assign_ids

AUTHOR_SKETCH_SCHEMA = "crypto_id bigint, fetch_day date, sketch binary"

_TERM_SHARDS = 8
_COINS_PER_BLOCK = 32


def _hash_authors(social: DataFrame) -> DataFrame:
    # Hash the author names because sketches ignore empty strings.
    with_author = filter_non_null_coin(social).filter(isnotnull(author_or_null()))
    return with_author.select(
        "crypto_id", "fetch_date", xxhash64("author").alias("author")
    )


def daily_author_sketches(social: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of authors per coin and fetch day, each at most 2^`precision` bytes."""
    return (
        _hash_authors(social)
        .groupBy("crypto_id", day_of("fetch_date").alias("fetch_day"))
        .agg(hll_sketch_agg("author", precision).alias("sketch"))
    )


def rolling_audience(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct authors using only the `daily_author_sketches` output."""
    exploded = sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
    return (
        exploded.groupBy("crypto_id", expr("date_add(fetch_day, age) AS fetch_day"))
        .agg(
            expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS authors_1d"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS authors_7d"),
        )
        .filter("authors_1d IS NOT NULL")
    )


def score_quantiles(social: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of post scores and comment counts per coin.

    Each result is an observed value with a relative rank error of at most about `1 / accuracy`.
    """
    metrics = ("score", "comment_count")
    summaries = (
        filter_non_null_coin(filter_posts(social))
        .groupBy("crypto_id")
        .agg(
            *(
                struct(
                    count(metric).alias("n"),
                    percentile_approx(metric, [0.5, 0.9, 0.99], accuracy).alias("at"),
                ).alias(metric)
                for metric in metrics
            )
        )
    )
    return (
        summaries.unpivot("crypto_id", list(metrics), "metric", "found")
        .select("crypto_id", "metric", "found.*")
        .filter("n > 0")
        .selectExpr(
            "crypto_id", "metric", "n", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def frequent_terms(
    news: DataFrame, social: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find every term with a relative frequency of at least `min_share`, per channel and week.

    Terms below 80% of that threshold are never reported, and the count error is less than 10% of it.
    Only fixed-size sketches are shuffled, and each week is sharded to parallelize the merge.
    """
    cutoff = 0.9 * min_share
    top_k = int(1 / cutoff) * 2
    max_tracked = int(20 / min_share)
    keys = ("channel", "week_start")
    occurrences = union_channels(news, social).select(
        "channel",
        week_start("fetch_date").alias("week_start"),
        explode(
            terms(concat_null_as_empty(" ", "title", "content"), MIN_WORD_LENGTH)
        ).alias("term"),
    )
    occurrences = occurrences.withColumn("term", lower("term"))
    shards = occurrences.groupBy(*keys, expr(f"pmod(hash(term), {_TERM_SHARDS})")).agg(
        expr(f"approx_top_k(term, {top_k}, {max_tracked}) AS top"),
        expr("count(*) AS terms"),
    )
    return (
        shards.withColumn("total_terms", F.sum("terms").over(Window.partitionBy(*keys)))
        .selectExpr(*keys, "inline(top) AS (term, estimate)", "total_terms")
        .filter(f"estimate >= {cutoff}D * total_terms")
    )


def audience_overlap(social: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate the size of the union and intersection of authors for each pair of coins.

    Posts are aggregated into one Theta sketch per coin, with at most 2^`precision` hashes. The remaining
    cost depends only on the number of coins: one comparison per output row. Coins are self-joined in
    blocks, so each sketch is shuffled once per block rather than once per pair.
    """
    sketches = (
        _hash_authors(social)
        .groupBy("crypto_id")
        .agg(theta_sketch_agg("author", precision).alias("sketch"))
    )
    indexed_sketches = assign_ids(sketches, ["crypto_id"], start=0, column="place")
    blocks = indexed_sketches.groupBy(
        expr(f"place DIV {_COINS_PER_BLOCK} AS block")
    ).agg(expr("collect_list(struct(crypto_id, sketch))"))
    replicated_blocks = blocks.toDF("block_b", "coins_b").withColumn(
        "block_a", expr("explode(sequence(0L, block_b))")
    )
    estimates = (
        replicated_blocks.join(blocks.toDF("block_a", "coins_a"), "block_a")
        .repartition(
            social.sparkSession.sparkContext.defaultParallelism, "block_a", "block_b"
        )
        .selectExpr("inline(coins_a) AS (coin_a, a)", "coins_b")
        .selectExpr("coin_a", "a", "inline(coins_b) AS (coin_b, b)")
        .filter("coin_a < coin_b")
        .selectExpr(
            "coin_a",
            "coin_b",
            f"theta_sketch_estimate(theta_union(a, b, {precision})) AS either_authors",
            "theta_sketch_estimate(theta_intersection(a, b)) AS shared_authors",
        )
    )
    return estimates.withColumn(
        "shared_authors", least("shared_authors", "either_authors")
    )
