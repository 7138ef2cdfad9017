"""Queries for database setup and table maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mentionlake.jobs import catalog, upkeep
from mentionlake.operators.filters import before, filter_time_range
from mentionlake.queries.defaults import scratch_database
from mentionlake.scratch import scratch_path
from mentionlake.sources.database import Database
from mentionlake.sources.landed import LandedTables


def setup_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup twice on a new database and return its catalog."""
    config_path = LandedTables(spark, data_dir).coins_file()
    database = Database(spark, scratch_path(spark, "database"))
    for _ in range(2):
        catalog.setup_database(database, config_path)
    return database.catalog.read().select(
        "crypto_id", "symbol", "name", "is_active", "created_at"
    )


def reset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count before and after a catalog reset."""
    tables = LandedTables(spark, data_dir)
    database = scratch_database(spark, **tables.state()._asdict())
    return catalog.reset_catalog(database, tables.coins_file())


def catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the configuration file into the catalog and return each coin with its merge action."""
    tables = LandedTables(spark, data_dir)
    database = scratch_database(spark, catalog=tables.catalog)
    actions = catalog.merge_catalog(database, tables.coins_file()).select(
        "crypto_id", "action"
    )
    merged = database.catalog.read().join(actions, "crypto_id")
    return merged.select("crypto_id", "name", "symbol", "is_active", "action")


def engagement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batch twice and return the latest score and comment count per post URL."""
    tables = LandedTables(spark, data_dir)
    database = scratch_database(spark)
    upkeep.seed_engagement(database, tables.social)
    for _ in range(2):
        upkeep.upsert_engagement(database, tables.social_staging, batch="staged")
    return upkeep.read_engagement(database)


def rescore_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all mentions with the current lexicon and return the change in each day's sentiment."""
    tables = LandedTables(spark, data_dir)
    database = scratch_database(spark, news=tables.news, social=tables.social)
    return upkeep.rescore_mentions(database, tables.lexicon)


def daily_rollup_merge(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[datetime, ...] = (datetime(2024, 1, 25), datetime(2024, 1, 30)),
) -> DataFrame:
    """Build the daily rollup from incremental loads split by fetch time, merging the last load twice."""
    tables = LandedTables(spark, data_dir)
    database = scratch_database(spark)
    loads = list(enumerate(zip((None, *cutoffs), (*cutoffs, None))))
    for load_index, (start, end) in (*loads, loads[-1]):
        load_dfs = [
            filter_time_range(df, "fetch_date", start, None)
            for df in (tables.news, tables.social)
        ]
        if end:
            load_dfs = [before(df, "fetch_date", end) for df in load_dfs]
        upkeep.merge_daily_rollup(database, *load_dfs, load=f"load-{load_index}")
    return upkeep.read_daily_rollup(database)
