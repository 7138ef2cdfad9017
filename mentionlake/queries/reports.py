"""Analytical reports over the stored mentions."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from mentionlake.operators import sentiment
from mentionlake.operators.sentiment_phrases import FULL_RULES, listed_rules
from mentionlake.plans import (
    audits,
    communities,
    networks,
    reactions,
    sketches,
    subjects,
    tone,
    volume,
)
from mentionlake.queries.defaults import AS_OF, FIRST_DAY, create_scratch_table
from mentionlake.schemas import FULL_LEXICON, INFORMAL_POSTS
from mentionlake.sources.landed import LandedTables


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each headline and post using the core rules."""
    tables = LandedTables(spark, data_dir)
    return tone.score_mentions(tables.news, tables.social, tables.lexicon)


def score_sentiment_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each headline and post, including idioms and special phrases."""
    tables = LandedTables(spark, data_dir)
    return tone.score_mentions(tables.news, tables.social, tables.lexicon, FULL_RULES)


def score_informal_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of informal posts using the full rules, with all term lists from `full_lexicon`."""
    tables = LandedTables(spark, data_dir)
    posts = tables.scan(INFORMAL_POSTS)
    lexicon = tables.scan(FULL_LEXICON)
    return sentiment.score_sentiment(
        posts, posts["text"], lexicon, ["id"], listed_rules(lexicon), keep=["id"]
    )


def daily_coin_series(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build a gap-filled series of daily and seven-day volume and sentiment per coin and channel."""
    return volume.daily_coin_series(
        *LandedTables(spark, data_dir).state(), first_day, as_of.date()
    )


def mention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mentions, polarity and authors by channel, coin and week, with subtotals."""
    tables = LandedTables(spark, data_dir)
    return volume.mention_rollup(tables.news, tables.social)


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily share of all mentions, rank and rank change."""
    tables = LandedTables(spark, data_dir)
    return volume.share_of_voice(tables.news, tables.social)


def fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of publication-to-fetch latency per channel and day."""
    tables = LandedTables(spark, data_dir)
    return audits.fetch_lag(tables.news, tables.social)


def coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Find the longest gap in mentions per coin and channel, and flag stale coverage."""
    return volume.coverage_gaps(
        *LandedTables(spark, data_dir).state(), first_day, as_of
    )


def mention_spikes(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_DAY
) -> DataFrame:
    """Detect spikes in each coin's daily post count against the prior week, skipping the first week."""
    return volume.mention_spikes(
        LandedTables(spark, data_dir).social, first_day + timedelta(days=7)
    )


def news_social_lead_lag(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Measure whether each coin's news leads or lags its posts, over the full days before `as_of`."""
    last_day = as_of.date() - timedelta(days=1)
    return volume.news_social_lead_lag(
        *LandedTables(spark, data_dir).state(), first_day, last_day
    )


def sentiment_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coin's daily news sentiment with its vote-weighted social sentiment."""
    tables = LandedTables(spark, data_dir)
    return tone.sentiment_divergence(tables.news, tables.social)


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon terms that contribute most to each coin's sentiment."""
    tables = LandedTables(spark, data_dir)
    return tone.sentiment_drivers(tables.news, tables.social, tables.lexicon)


def smoothed_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed daily sentiment index per coin."""
    tables = LandedTables(spark, data_dir)
    return tone.smoothed_sentiment(tables.news, tables.social)


def news_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize posts about each article's coin in the six hours before and after publication."""
    tables = LandedTables(spark, data_dir)
    return reactions.news_reaction(tables.news, tables.social)


def latest_news_before_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each post to the latest article about its coin, with a one-day lookback."""
    tables = LandedTables(spark, data_dir)
    return reactions.latest_news_before_post(tables.news, tables.social)


def top_posts_per_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scoring posts per coin."""
    return communities.top_posts_per_coin(LandedTables(spark, data_dir).social)


def community_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active communities per coin."""
    return communities.community_leaderboard(LandedTables(spark, data_dir).social)


def author_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of posts by the same author about the same coin."""
    return communities.author_bursts(LandedTables(spark, data_dir).social)


def detect_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the coins referenced in each mention's text."""
    return subjects.detect_coins(*LandedTables(spark, data_dir).state())


def coin_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin pairs that co-occur in posts, with their lift."""
    tables = LandedTables(spark, data_dir)
    return subjects.coin_comentions(tables.catalog, tables.social)


def trending_terms(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the terms whose frequency grew most in each coin's titles this week."""
    tables = LandedTables(spark, data_dir)
    return subjects.trending_terms(tables.news, tables.social, as_of)


def syndicated_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stories syndicated under multiple URLs and the earliest source of each."""
    return subjects.syndicated_headlines(LandedTables(spark, data_dir).news)


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each repost to its original post and report the cascade size."""
    return networks.repost_cascades(LandedTables(spark, data_dir).social)


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by PageRank on the user-mention graph."""
    return networks.author_influence(LandedTables(spark, data_dir).social)


def promotion_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of authors connected by duplicate post titles."""
    return networks.promotion_rings(LandedTables(spark, data_dir).social)


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day distinct authors per coin from stored daily sketches."""
    sketch_table = create_scratch_table(spark, sketches.AUTHOR_SKETCH_SCHEMA)
    sketch_table.append(
        sketches.daily_author_sketches(LandedTables(spark, data_dir).social)
    )
    return sketches.rolling_audience(sketch_table.read())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of post scores and comment counts per coin."""
    return sketches.score_quantiles(LandedTables(spark, data_dir).social)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms per channel and week."""
    tables = LandedTables(spark, data_dir)
    return sketches.frequent_terms(tables.news, tables.social)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of authors shared by each pair of coins."""
    return sketches.audience_overlap(LandedTables(spark, data_dir).social)
