"""Predict which coin a text is about.

The model is a decision list (Yarowsky, ACL 1994): a table that maps each feature to a coin and a
confidence. A text is classified by its highest-confidence feature. The table is built and applied
with joins, so neither the vocabulary nor the number of coins is limited by one machine's memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, explode, expr, lit, posexplode

from mentionlake.functions.text import extract_lowercase_terms
from mentionlake.operators.skew import find_hot_keys_from_counts, salted_join

MODEL_SCHEMA = (
    "part int, term string, texts bigint, crypto_id bigint, confidence double"
)

_FEATURE_KEYS = ["part", "term"]


def _extract_features(
    mentions: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Extract distinct title and content terms separately, plus an empty default feature for every text."""
    term_arrays = array(
        array(lit("")),
        extract_lowercase_terms("title"),
        extract_lowercase_terms("content"),
    )
    return mentions.select(
        *passthrough_cols, posexplode(term_arrays).alias("part", "terms")
    ).select(*passthrough_cols, "part", explode(array_distinct("terms")).alias("term"))


def train_attribution(labelled_df: DataFrame, smoothing: float = 2.0) -> DataFrame:
    """Train a decision list on mentions with `title`, `content` and a non-null `crypto_id`.

    A feature's confidence is the share of its most frequent coin, with `smoothing` added to the denominator.
    """
    return (
        _extract_features(labelled_df, ["crypto_id"])
        .groupBy(*_FEATURE_KEYS, "crypto_id")
        .count()
        .groupBy(*_FEATURE_KEYS)
        .agg(expr("sum(count) AS texts"), expr("max(struct(count, crypto_id)) AS best"))
        .filter("best.count > 1 OR term = ''")
        .selectExpr(
            *_FEATURE_KEYS,
            "texts",
            "best.crypto_id",
            f"best.count / (texts + {smoothing}D) AS confidence",
        )
    )


def predict_attribution(
    model: DataFrame, mentions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `predicted_id` and `confidence` for each mention, identified by `keys`."""
    hot_keys = find_hot_keys_from_counts(model, _FEATURE_KEYS, "texts")
    matched_df = salted_join(
        _extract_features(mentions, keys),
        model.drop("texts"),
        _FEATURE_KEYS,
        hot=hot_keys,
    )
    best_match_df = matched_df.groupBy(*keys).agg(
        expr("max(struct(confidence, crypto_id)) AS best")
    )
    return best_match_df.selectExpr(
        *keys, "best.crypto_id AS predicted_id", "best.confidence"
    )
