"""Aggregates and ratios over mentions.

Sentiment is summed as an exact decimal before dividing. This makes results independent of
partitioning and prevents a tiny negative mean from being treated as zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    try_divide,
)

# Scores have four decimal places.
_SCORE_SCALE = 10_000


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is null or zero."""
    return try_divide(_to_column(numerator).cast("double"), denominator)


def exact_mean(sentiment_sum: Column | str, weight: Column | str) -> Column:
    """Return the double nearest to the exact mean by scaling both operands to integers before dividing."""
    return ratio(
        _to_column(sentiment_sum) * _SCORE_SCALE,
        _to_column(weight) * float(_SCORE_SCALE),
    )


def sentiment_totals() -> list[Column]:
    """Return the partial aggregates `sentiment_sum` and `scored`, from which means can be merged exactly."""
    return [
        expr("sum(sentiment_score) AS sentiment_sum"),
        expr("count(sentiment_score) AS scored"),
    ]


def mean_sentiment(score: Column | str = "sentiment_score") -> Column:
    """Return the mean of the non-null scores in a group, or null if there are none."""
    return exact_mean(F.sum(score), count(score))


def count_distinct_mentions(key_col: str = "id") -> Column:
    """Count the distinct mentions in a group by `key_col` (id or url)."""
    return count_distinct(key_col)


def count_polarity() -> list[Column]:
    """Return the `positive` and `negative` count aggregates. Neutral scores count as positive; nulls are ignored."""
    return [
        expr("count_if(sentiment_score >= 0) AS positive"),
        expr("count_if(sentiment_score < 0) AS negative"),
    ]


def sum_engagement() -> list[Column]:
    """Return the `total_comments` and `total_score` aggregates; each is null if it has no non-null input."""
    return [
        expr("sum(comment_count) AS total_comments"),
        expr("sum(score) AS total_score"),
    ]


def sentiment_flag(sentiment_sum: Column | str) -> Column:
    """Return 1.0 if the sum is non-negative, 0.0 if it is negative, or null if there are no scores."""
    return (_to_column(sentiment_sum) >= 0).cast("double")


def percent_change(
    current: Column | str, previous: Column | str, signed_base: bool = True
) -> Column:
    """Return the percent change from `previous` to `current`, or 0 if either is null or `previous` is 0.

    With `signed_base`, a negative `previous` flips the sign of the result.
    """
    base = _to_column(previous) if signed_base else F.abs(previous)
    change = try_divide((_to_column(current) - _to_column(previous)) * 100.0, base)
    # An unchanged negative base yields -0.0; adding zero normalizes it to 0.0.
    return coalesce(change + 0.0, lit(0.0))
