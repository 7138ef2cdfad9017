"""Row filters. Filters on `fetch_date` also prune `fetch_day` partitions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mentionlake.functions.times import day_of, moment


def filter_time_range(
    df: DataFrame, time_column: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep rows with `time_column` between `start` and `end`, inclusive. None leaves that side unbounded."""
    can_prune_partitions = time_column == "fetch_date" and "fetch_day" in df.columns
    if start is not None:
        df = df.filter(col(time_column) >= moment(start))
        if can_prune_partitions:
            df = df.filter(col("fetch_day") >= day_of(moment(start)))
    if end is not None:
        df = df.filter(col(time_column) <= moment(end))
        if can_prune_partitions:
            df = df.filter(col("fetch_day") <= day_of(moment(end)))
    return df


def filter_since(
    df: DataFrame, time_column: str, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Keep rows at or after `as_of - lookback`, including rows later than `as_of`."""
    return filter_time_range(df, time_column, as_of - lookback, None)


def before(df: DataFrame, time_column: str, end: datetime) -> DataFrame:
    """Keep rows strictly earlier than `end`."""
    return filter_time_range(df, time_column, None, end - timedelta(microseconds=1))


def filter_posts(social: DataFrame) -> DataFrame:
    """Keep only posts, excluding comments and rows of unknown type."""
    return social.filter("is_post")


def filter_non_null_coin(mentions: DataFrame) -> DataFrame:
    return mentions.filter("crypto_id IS NOT NULL")
