"""Deduplicate mentions by URL. URLs are compared exactly, and null URLs never match each other.

Throughout this module, `arrival_columns` both order the rows and uniquely identify them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from mentionlake.operators.bloom import flag_possible_matches
from mentionlake.operators.ranking import top_k_per_group
from mentionlake.operators.skew import salted_join


def _add_dedup_key(df: DataFrame, arrival_columns: Sequence[str]) -> DataFrame:
    """Add the deduplication key `_key`: the URL, falling back to the arrival columns if it is null.

    This keeps distinct rows without a URL while still detecting redeliveries of the same row.
    """
    fallback_key = (
        f"to_json(struct({', '.join(arrival_columns)}))"
        if set(arrival_columns) <= set(df.columns)
        else "NULL"
    )
    return df.withColumn("_key", expr(f"coalesce(concat('url ', url), {fallback_key})"))


def _first_per_key(keyed: DataFrame, arrival_columns: Sequence[str]) -> DataFrame:
    return top_k_per_group(keyed, ["_key"], arrival_columns, 1).drop("position")


def _get_existing_keys(
    keyed: DataFrame, existing: DataFrame, arrival_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct existing keys that occur in the batch, possibly with false positives.

    A bounded-size Bloom filter built from the batch pre-filters the existing keys before any shuffle.
    """
    flagged_keys = flag_possible_matches(
        _add_dedup_key(existing, arrival_columns).select("_key"), keyed, "_key"
    )
    return flagged_keys.filter("possible").select("_key").distinct()


def deduplicate_by_url(df: DataFrame, arrival_columns: Sequence[str]) -> DataFrame:
    """Keep the first row for each URL, and all distinct rows without a URL."""
    return _first_per_key(_add_dedup_key(df, arrival_columns), arrival_columns).drop(
        "_key"
    )


def flag_known_urls(
    batch: DataFrame, existing: DataFrame, arrival_columns: Sequence[str]
) -> DataFrame:
    """Add `known`: true for rows already in `existing`, regardless of coin."""
    keyed = _add_dedup_key(batch, arrival_columns)
    existing_keys = _get_existing_keys(keyed, existing, arrival_columns).withColumn(
        "known", lit(True)
    )
    return (
        salted_join(keyed, existing_keys, ["_key"], "left")
        .fillna(False, ["known"])
        .drop("_key")
    )


def drop_known_urls(
    batch: DataFrame, existing: DataFrame, arrival_columns: Sequence[str]
) -> DataFrame:
    """Drop rows that are already in `existing`."""
    return (
        flag_known_urls(batch, existing, arrival_columns)
        .filter("NOT known")
        .drop("known")
    )


def get_new_mentions(
    batch: DataFrame, existing: DataFrame, arrival_columns: Sequence[str]
) -> DataFrame:
    """Combine `deduplicate_by_url` and `drop_known_urls`, sharing one shuffle."""
    keyed = _add_dedup_key(batch, arrival_columns)
    existing_keys = _get_existing_keys(keyed, existing, arrival_columns)
    return (
        _first_per_key(keyed, arrival_columns)
        .join(existing_keys, "_key", "left_anti")
        .drop("_key")
    )
