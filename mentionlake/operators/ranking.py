"""Sorting and top-k selection. Ties are always broken by id, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, desc_nulls_first, desc_nulls_last, row_number


def _add_position(coins: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort and prepend a `position` column. Expects at most one row per catalog coin."""
    return coins.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_entities(
    coins: DataFrame, measure: Column | str, k: int | None = 3
) -> DataFrame:
    """Return the top `k` coins by `measure` with their `position`, or all coins if `k` is None."""
    order_by = (desc(measure), "crypto_id")
    return _add_position(
        coins if k is None else coins.orderBy(*order_by).limit(k), *order_by
    )


def first_entities(catalog: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` coins with the lowest ids."""
    return catalog.orderBy("crypto_id").limit(k)


def sort_by_name(coins: DataFrame) -> DataFrame:
    """Sort coins by `crypto_name` in code point order and add their `position`."""
    return _add_position(coins, "crypto_name", "crypto_id")


def top_row(mentions: DataFrame, measure: str, nulls_first: bool = True) -> DataFrame:
    """Return the single mention with the highest `measure`."""
    descending = desc_nulls_first if nulls_first else desc_nulls_last
    return mentions.orderBy(descending(measure), "id").limit(1)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group with their `position`.

    Spark applies the limit in every task before the shuffle, so a large group shuffles at most
    `k` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {int(k)}")
