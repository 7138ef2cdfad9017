"""Skew-resistant row numbering, running aggregates and as-of joins that can split a key across tasks.

Each range-partitions the rows into evenly sized blocks, computes within each block, and adds the
carry-over from earlier blocks. The blocks are materialized first so they are stable across task retries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from mentionlake.scratch import materialize


def _preceding_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def assign_ids(
    df: DataFrame, arrival_columns: Sequence[str], start: int = 1, column: str = "id"
) -> DataFrame:
    """Assign consecutive ids beginning at `start`, ordered by `arrival_columns`."""
    position_columns = {
        "_block": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    blocks = materialize(df.orderBy(*arrival_columns).withColumns(position_columns))
    # Only one row per partition is collected to the driver.
    block_stats = blocks.groupBy("_block").agg(count("*"), F.min("_serial")).collect()
    offsets = [0] * (max((block for block, _, _ in block_stats), default=0) + 1)
    for block, row_count, first_serial in sorted(block_stats):
        offsets[block] = start - first_serial
        start += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_block]"
    return blocks.withColumn(column, expr(f"_serial + {offset_expr}")).drop(
        "_block", "_serial"
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates per key over the strictly preceding rows, ordered by `order_by`.

    `sums` and `maxima` map each output column to its source column. With no preceding values, a sum
    is 0 and a maximum is null. Keys must not be null. Rows that tie on `order_by` share a block, so
    end it with a tiebreaker column.
    """
    sums, maxima = sums or {}, maxima or {}
    blocks = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    aggs = {name: (F.sum, source) for name, source in sums.items()}
    aggs |= {name: (F.max, source) for name, source in maxima.items()}

    block_totals = blocks.groupBy(*keys, "_block").agg(
        *(agg_fn(source).alias(name) for name, (agg_fn, source) in aggs.items())
    )
    preceding_blocks = _preceding_window(keys, ["_block"])
    carry_over = block_totals.select(
        *keys,
        "_block",
        count("*").over(preceding_blocks).alias("_blocks_before"),
        *(
            agg_fn(name).over(preceding_blocks).alias(f"_carried_{name}")
            for name, (agg_fn, _) in aggs.items()
        ),
    )
    # Only a block's first key can start in an earlier block, so at most one row per partition is broadcast.
    carry_over = carry_over.filter("_blocks_before > 0").drop("_blocks_before")

    within_block = _preceding_window([*keys, "_block"], order_by)
    results = {
        name: zeroifnull(col(name)) + zeroifnull(col(f"_carried_{name}"))
        for name in sums
    }
    results |= {name: greatest(name, f"_carried_{name}") for name in maxima}
    return (
        blocks.withColumns(
            {
                name: agg_fn(source).over(within_block)
                for name, (agg_fn, source) in aggs.items()
            }
        )
        .join(broadcast(carry_over), [*keys, "_block"], "left")
        .withColumns(results)
        .drop("_block", *(f"_carried_{name}" for name in aggs))
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    join_key: str,
    time_column: str,
    allow_equal: bool = True,
) -> DataFrame:
    """Join each probe row to the latest event with the same key as of its time, as the struct `match`.

    Both sides must have non-null `join_key` and `time_column`. `match` holds the event's non-key columns,
    time first, and is null if no event matches. Ties go to the event with the greatest column values.
    """
    value_columns = [
        name for name in events.columns if name not in (join_key, time_column)
    ]
    events = events.select(
        join_key,
        time_column,
        struct(time_column, *value_columns).alias("_event"),
        lit(0 if allow_equal else 2).alias("_side"),
        F.hash(*events.columns).alias("_tie"),
    )
    tagged_probes = probes.withColumns(
        {"_side": lit(1), "_tie": F.hash(*probes.columns)}
    )
    timeline = tagged_probes.unionByName(events, allowMissingColumns=True)
    matched = add_running_aggregates(
        timeline, [join_key], [time_column, "_side", "_tie"], maxima={"match": "_event"}
    )
    return matched.filter("_side = 1").select(*probes.columns, "match")
