"""A Bloom filter implemented as a broadcast table, for pre-filtering a large table before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# Filter size in 64-bit words; only non-zero words are broadcast. The false positive rate is about 3%
# at 30 million keys, and rises beyond that.
FILTER_WORDS = 1 << 22


def _word(key: str) -> Column:
    return expr(f"xxhash64({key}) & {FILTER_WORDS - 1} AS _word")


def _bit_mask(key: str) -> Column:
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {n}) & 63))"
            for n in (32, 38, 44, 50)
        )
    )


def flag_possible_matches(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Add `possible`: true for every row whose `key` is in `keys_df`, plus a few false positives."""
    bloom_filter = keys_df.groupBy(_word(key)).agg(bit_or(_bit_mask(key)).alias("_set"))
    return (
        df.select("*", _word(key))
        .join(broadcast(bloom_filter), "_word", "left")
        .withColumn(
            "possible",
            col("_set").bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key)),
        )
        .drop("_word", "_set")
    )
