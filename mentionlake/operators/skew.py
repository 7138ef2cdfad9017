"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from mentionlake.scratch import materialize
from mentionlake.session import shuffle_partitions

# A key is hot once it has half the rows of an average shuffle partition. The minimum row count
# excludes keys that a single task can easily process.
HOT_PARTITION_SHARE = 0.5
MIN_HOT_KEY_ROWS = 50_000

MAX_BROADCAST_BYTES = 16 << 20

_UNKNOWN_SIZE = 2**63 - 1
_MAX_TRACKED_KEYS = 1_000_000

# Maps the hash of each hot key to its number of salt buckets.
HotKeys = Mapping[int, int]


def _scanned_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )


def ensure_size_stats(lookup: DataFrame) -> DataFrame:
    """Return `lookup`, materializing it first if Spark has no size statistics for it."""
    return materialize(lookup) if _scanned_bytes(lookup) >= _UNKNOWN_SIZE else lookup


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether `lookup` is small enough to broadcast, based on the size of its input files.

    The query may filter, project or aggregate its inputs, but must not multiply their rows.
    """
    return _scanned_bytes(lookup) <= MAX_BROADCAST_BYTES


def _hot_key_threshold(df: DataFrame, total_rows: int) -> int:
    return max(
        int(total_rows * HOT_PARTITION_SHARE / shuffle_partitions(df.sparkSession)),
        MIN_HOT_KEY_ROWS,
    )


def _allocate_salt_buckets(
    counts: Iterable[tuple[int, int]], threshold: int
) -> HotKeys:
    """Assign each hot key a power-of-two bucket count that keeps its buckets well below `threshold`."""
    return {
        key: 2 << (count // threshold).bit_length()
        for key, count in counts
        if count >= threshold
    }


def find_hot_keys(
    df: DataFrame, on: Sequence[str], row_count: int | None = None
) -> HotKeys:
    """Find up to two hot keys per shuffle partition, using a single-pass top-k sketch.

    The scan is skipped if `row_count` shows that no key can be hot.
    """
    if row_count is not None and row_count < MIN_HOT_KEY_ROWS:
        return {}
    max_hot_keys = min(
        int(shuffle_partitions(df.sparkSession) / HOT_PARTITION_SHARE),
        _MAX_TRACKED_KEYS,
    )
    sketch_size = min(max(10 * max_hot_keys, 1000), _MAX_TRACKED_KEYS)
    top_key_counts, total_rows = (
        df.select(xxhash64(*on).alias("key"))
        .agg(expr(f"approx_top_k(key, {max_hot_keys}, {sketch_size})"), F.count("*"))
        .first()
    )
    return _allocate_salt_buckets(top_key_counts, _hot_key_threshold(df, total_rows))


def find_hot_keys_from_counts(
    counts: DataFrame, on: Sequence[str], count_col: str
) -> HotKeys:
    """Like `find_hot_keys`, but for a table with one row per key and its row count in `count_col`."""
    total_rows, max_count = counts.agg(F.sum(count_col), F.max(count_col)).first()
    threshold = _hot_key_threshold(counts, total_rows or 0)
    if (max_count or 0) < threshold:
        return {}
    return _allocate_salt_buckets(
        counts.filter(col(count_col) >= threshold)
        .select(xxhash64(*on), count_col)
        .collect(),
        threshold,
    )


def _salt_bucket_count(on: Sequence[str], hot: HotKeys) -> Column:
    keys_by_bucket_count = defaultdict(list)
    for key, bucket_count in hot.items():
        keys_by_bucket_count[bucket_count].append(key)
    cases = (
        when(xxhash64(*on).isin(keys), bucket_count)
        for bucket_count, keys in keys_by_bucket_count.items()
    )
    return coalesce(*cases, lit(1))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    salt_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Join `df` to `lookup` with an inner or any left join, salting hot keys across tasks.

    The salt is a hash of the `salt_by` columns (all by default), so it is deterministic across task
    retries. Matching `lookup` rows are replicated once per salt value. The choice of `hot` keys
    affects only performance. The join keys must have the same types on both sides.
    """
    hot = find_hot_keys(df, on) if hot is None else hot
    if not hot:
        return df.join(lookup, list(on), how)
    bucket_count = _salt_bucket_count(on, hot)
    salted = df.withColumn(
        "_salt", pmod(F.hash(*(salt_by or df.columns)), bucket_count)
    )
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), bucket_count - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Join `df` to a lookup table, using a broadcast join if it is small and `salted_join` otherwise."""
    lookup = ensure_size_stats(lookup)
    if is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how, salt_by=salt_by)


def balanced_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two possibly skewed DataFrames, salting each hot key on the side where it is hot."""
    hot = find_hot_keys(right, on)
    if not hot:
        return salted_join(left, right, on)
    is_hot = xxhash64(*on).isin(*hot)
    remaining_joined = salted_join(left.filter(~is_hot), right.filter(~is_hot), on)
    return remaining_joined.unionByName(
        salted_join(right.filter(is_hot), left.filter(is_hot), on, hot=hot)
    )
