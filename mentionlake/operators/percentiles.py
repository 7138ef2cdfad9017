"""Exact percentiles of groups of any size, without sorting or collecting their rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, isnotnull, lit

from mentionlake.operators.skew import lookup_join
from mentionlake.scratch import materialize


def _select_row_at_rank(
    counts: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the row in each group that contains rank `place`, and make `place` relative to that row."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    relative_rank = col("place") - F.sum("count").over(running_window) + col("count")
    return counts.withColumn("place", relative_rank).filter("place BETWEEN 1 AND count")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_width: float,
) -> DataFrame:
    """Compute exact nearest-rank percentiles for each non-null key.

    Each percentile is the value at rank `ceil(percent * n / 100)` among the n non-null values.
    `percentiles` maps output column names to percents. A histogram locates the bucket containing
    each rank, and a second scan counts the distinct values in only those buckets. Choose
    `bucket_width` so that neither the bucket count nor the distinct values per bucket go far
    beyond millions.
    """
    bucketed = df.filter(isnotnull(value_col)).select(
        *keys,
        value_col,
        floor(col(value_col).cast("double") / bucket_width).alias("bucket"),
    )
    histogram = (
        bucketed.groupBy(*keys, "bucket")
        .count()
        .withColumn("size", F.sum("count").over(Window.partitionBy(*keys)))
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("place", expr("greatest((percent * size + 99) DIV 100, 1)"))
    )
    # Materialize so that size statistics show it is small and the second scan joins without a shuffle.
    target_buckets = materialize(
        _select_row_at_rank(histogram, [*keys, "percent"], "bucket").drop(
            "count", "size"
        )
    )
    candidates = lookup_join(bucketed, target_buckets, [*keys, "bucket"])
    value_counts = candidates.groupBy(*keys, "percent", "place", value_col).count()
    percentile_rows = _select_row_at_rank(value_counts, [*keys, "percent"], value_col)
    return percentile_rows.groupBy(*keys).agg(
        *(
            expr(f"max({value_col}) FILTER (WHERE percent = {percent}) AS {name}")
            for name, percent in percentiles.items()
        )
    )
