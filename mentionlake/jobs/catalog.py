"""Jobs that initialize the database and sync its coin catalog with the configuration file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from mentionlake.functions.times import moment, utc_now
from mentionlake.operators.constraints import apply_defaults
from mentionlake.operators.ranking import top_k_per_group
from mentionlake.operators.unions import union_all
from mentionlake.schemas import CATALOG
from mentionlake.scratch import materialize_and_measure
from mentionlake.sources.config import read_catalog
from mentionlake.sources.database import Database


def _load_coin_config(database: Database, config_path: str) -> DataFrame:
    """Load the first config entry per id that satisfies the catalog's not-null and length constraints.

    Trailing spaces beyond a length limit are truncated.
    """
    entries = read_catalog(database.spark, config_path).dropna(
        subset=list(CATALOG.required)
    )
    for col_name, max_length in CATALOG.max_lengths.items():
        entries = entries.filter(
            f"{col_name} IS NULL OR length(rtrim({col_name})) <= {max_length}"
        )
        entries = entries.withColumn(col_name, expr(f"left({col_name}, {max_length})"))
    deduplicated = top_k_per_group(entries, ["crypto_id"], ["entry_no"], 1)
    return deduplicated.select("crypto_id", "name", "symbol")


def setup_database(database: Database, config_path: str) -> None:
    """Create any missing tables and seed the catalog if it is new. This operation is idempotent."""
    database.create_tables()
    if not database.catalog.version():
        coins = _load_coin_config(database, config_path)
        database.catalog.replace(apply_defaults(coins, CATALOG, utc_now()))


def reset_catalog(database: Database, config_path: str) -> DataFrame:
    """Truncate every table that references the catalog, then reload the catalog.

    Derived tables are also truncated. Returns the row counts of the four main tables before and after the reset.
    """
    coins = _load_coin_config(database, config_path)
    dependent_tables = (database.news, database.social, database.metrics)

    def count_rows(count_col: str) -> list[DataFrame]:
        return [
            table.read().selectExpr(
                f"'{table.name}' AS table_name", f"count(*) AS {count_col}"
            )
            for table in (database.catalog, *dependent_tables)
        ]

    counts_before = count_rows("rows_before")
    # All other tables are derived from the mentions or hold ingestion metadata, so truncate them too.
    for table in database.stored_tables():
        if table.name != database.catalog.name and table.version():
            table.truncate()
    database.catalog.replace(apply_defaults(coins, CATALOG, utc_now()))
    return (
        union_all(*counts_before, *count_rows("rows_after"))
        .groupBy("table_name")
        .agg(
            *(
                F.max(count_col).alias(count_col)
                for count_col in ("rows_before", "rows_after")
            )
        )
    )


def merge_catalog(database: Database, config_path: str) -> DataFrame:
    """Upsert the configured coins as active and deactivate the rest. No rows are deleted.

    Returns the merged catalog with the `action` taken on each coin.
    """
    coins = _load_coin_config(database, config_path)
    entries = coins.selectExpr("crypto_id", "struct(name, symbol) AS entry")
    action_expr = """
        CASE WHEN name IS NULL THEN 'inserted'
             WHEN entry IS NULL THEN IF(is_active <=> false, 'unchanged', 'deactivated')
             WHEN name = entry.name AND symbol <=> entry.symbol AND is_active THEN 'unchanged'
             ELSE 'updated' END
    """
    merged = (
        database.catalog.read()
        .join(entries, "crypto_id", "full")
        .withColumn("now", moment(utc_now()))
        .selectExpr(
            "crypto_id",
            "coalesce(entry.name, name) AS name",
            "IF(entry IS NULL, symbol, entry.symbol) AS symbol",
            "IF(name IS NULL, now, created_at) AS created_at",
            "entry IS NOT NULL AS is_active",
            f"{action_expr} AS action",
        )
    )
    merged, changed_count = materialize_and_measure(
        merged, expr("count_if(action <> 'unchanged')")
    )
    if changed_count:
        database.catalog.replace(merged)
    return merged
