"""Sort-based exact deduplication using only DataFrame functions.

The normalized bytes are range-partitioned on sampled bounds, Spark's external sort makes equal texts
adjacent in each partition, and each row is compared in full with the previous one. Equality never relies
on a hash.

A range bound can fall inside a large duplicate group and spread it over several partitions. These parts
are merged afterwards by comparing one representative row from each, again on the full content.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    expr,
    first,
    get,
    lag,
    lit,
    row_number,
    rpad,
    sha2,
    split,
    struct,
    substring,
    when,
)

from mentionlake.llm.columns import ascii_lower
from mentionlake.scratch import materialize
from mentionlake.session import shuffle_partitions

_SAMPLES_PER_RANGE, _MOST_SAMPLES = 100, 1_000_000
_LEADING_BYTES = 8


def _add_sort_keys(df: DataFrame, normalize: Callable[[Column], Column]) -> DataFrame:
    """Add the normalized `content` and the short keys used for range partitioning.

    `content_key` is the leading bytes plus a digest, which separates texts with a long common prefix.
    `row_key` appends a hash of the id to spread out duplicates of the same text.
    """
    content = normalize(coalesce("text", lit(""))).cast("binary")
    prefix = F.hex(rpad("content", _LEADING_BYTES, lit(b"\0")))
    return (
        df.withColumn("content", content)
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn("content_key", concat(prefix, substring("text_sha256", 1, 16)))
        .withColumn("row_key", concat("content_key", F.hex(F.hash("id"))))
        .drop("text")
    )


def _sample_range_bounds(
    df: DataFrame, normalize: Callable[[Column], Column], num_ranges: int
) -> list[str]:
    """Return row keys that split a bounded sample into `num_ranges` equal parts. They affect skew, not results."""
    sample_size = min(num_ranges * _SAMPLES_PER_RANGE, _MOST_SAMPLES)
    sample = df.sample(min(sample_size / max(df.count(), 1), 1.0), seed=0)
    keys = sorted(
        key for (key,) in _add_sort_keys(sample, normalize).select("row_key").collect()
    )
    return (
        sorted({keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)})
        if keys
        else []
    )


def _assign_ranges(keyed_df: DataFrame, bounds: list[str]) -> DataFrame:
    """Partition by `range`, found by binary search. `beyond` flags rows that may have duplicates in other ranges."""
    bounds_array = split(lit(",".join(["", *bounds])), ",")
    steps = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance_search(low: Column, step: Column) -> Column:
        return when(
            col("row_key") >= get(bounds_array, low + step), low + step
        ).otherwise(low)

    at_lower, at_upper = (
        get(bounds_array, col("range") + i).startswith(col("content_key"))
        for i in (0, 1)
    )
    return (
        keyed_df.withColumn("range", aggregate(steps, lit(0), advance_search))
        .withColumn("beyond", coalesce(at_lower | at_upper, lit(False)))
        .drop("row_key", "content_key")
        .repartitionById(len(bounds) + 1, "range")
    )


def _label_duplicate_runs(partitioned_df: DataFrame, id_order: Column) -> DataFrame:
    """Number the runs of consecutive duplicates in each range, and add each run's size and first id."""
    range_window = Window.partitionBy("range").orderBy("content", id_order)
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "run")
    return (
        partitioned_df.withColumn(
            "is_head", ~col("content").eqNullSafe(lag("content").over(range_window))
        )
        .withColumn("run", count_if("is_head").over(cumulative_window))
        .withColumn(
            "border_content", when(col("is_head") & col("beyond"), col("content"))
        )
        .drop("content", "beyond")
        .withColumns(
            {
                "run_size": count("*").over(run_window),
                "head_id": F.max(when(col("is_head"), col("id"))).over(run_window),
            }
        )
    )


def _sort_and_compare(
    df: DataFrame, keep: str, normalize: Callable[[Column], Column]
) -> DataFrame:
    """Add `keep_id, group_size, kept, text_sha256` to a DataFrame of `id, text`."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    id_order = asc_nulls_last("id") if keep == "smallest" else desc_nulls_last("id")
    bounds = _sample_range_bounds(df, normalize, shuffle_partitions(df.sparkSession))
    runs = materialize(
        _label_duplicate_runs(
            _assign_ranges(_add_sort_keys(df, normalize), bounds), id_order
        )
    )

    # Only runs at a range boundary are merged. There are two per range, which bounds the broadcast size.
    content_window = Window.partitionBy("border_content").orderBy(id_order, "range")
    unbounded_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_runs = runs.filter("border_content IS NOT NULL").select(
        "range",
        "run",
        first("id").over(unbounded_window).alias("group_id"),
        F.sum("run_size").over(unbounded_window).alias("total_size"),
        row_number().over(content_window).alias("part"),
    )
    return runs.join(broadcast(boundary_runs), ["range", "run"], "left").withColumns(
        {
            "keep_id": coalesce("group_id", "head_id"),
            "group_size": coalesce("total_size", "run_size"),
            "kept": expr("is_head AND coalesce(part, 1) = 1"),
        }
    )


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    normalize: Callable[[Column], Column] = ascii_lower,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id with the `keep_id, group_size, kept, text_sha256` of its normalized text.

    Exactly one row per duplicate group is marked `kept`, even among identical rows. `keep` selects the
    smallest or largest id, with null ids ranked last. Null text is treated as an empty string.
    """
    df = docs.select(col(id_column).alias("id"), col(text).alias("text"))
    return _sort_and_compare(df, keep, normalize).select(
        col("id").alias(id_column), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    normalize: Callable[[Column], Column] = ascii_lower,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all original columns unchanged."""
    df = docs.select(
        col(id_column).alias("id"), col(text).alias("text"), struct("*").alias("row")
    )
    return _sort_and_compare(df, keep, normalize).filter("kept").select("row.*")
