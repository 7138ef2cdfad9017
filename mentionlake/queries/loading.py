"""Queries that load messages and staged rows into the mention tables and audit dropped records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from mentionlake.feeds import BUILT_IN_FEEDS
from mentionlake.jobs import catalog, ingest, recovery
from mentionlake.jobs.ingest import ABORT_MESSAGE, IngestOptions
from mentionlake.operators.constraints import VIOLATIONS
from mentionlake.operators.unions import union_all
from mentionlake.plans import audits
from mentionlake.queries.defaults import scratch_database
from mentionlake.schemas import MENTIONS, MESSAGE_KEY, NEWS, SOCIAL, STAGED_KEY
from mentionlake.scratch import scratch_path
from mentionlake.sources.landed import LandedTables

_ITEM_KEY = (*MESSAGE_KEY, "item_pos")


def _ingest_channel(spark: SparkSession, data_dir: str, channel: str) -> DataFrame:
    tables = LandedTables(spark, data_dir)
    seed_tables = {channel: tables.scan(MENTIONS[channel])}
    database = scratch_database(spark, catalog=tables.catalog, **seed_tables)
    options = IngestOptions(
        tables.lexicon, feeds=[f for f in BUILT_IN_FEEDS if f.channel == channel]
    )
    messages = tables.messages.filter(col("topic").isin(options.topics))
    load_id = ingest.ingest_messages(database, messages, options)
    return (
        database.mentions[channel]
        .read_load(load_id)
        .select(*_ITEM_KEY, *MENTIONS[channel].columns)
    )


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages from both news feeds and return the inserted articles."""
    return _ingest_channel(spark, data_dir, NEWS).drop("read_count", "created_at")


def ingest_social(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages from the social feed and return the inserted posts."""
    return _ingest_channel(spark, data_dir, SOCIAL)


def ingest_abort_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mentions ingested when each page is aborted at its first invalid or duplicate item."""
    tables = LandedTables(spark, data_dir)
    database = scratch_database(spark, *tables.state())
    options = IngestOptions(tables.lexicon, on_error=ABORT_MESSAGE)
    ingest.ingest_messages(database, tables.messages, options)
    return ingest.ingested_mentions(database).drop("id", "fetch_date")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and return the messages and items written to the rejects table."""
    tables = LandedTables(spark, data_dir)
    database = scratch_database(spark, *tables.state())
    ingest.ingest_messages(database, tables.messages, IngestOptions(tables.lexicon))
    return database.rejects.read().select(*_ITEM_KEY, "reason")


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the configured coins, replay the rejects twice and return each rejected item's outcome."""
    tables = LandedTables(spark, data_dir)
    database = scratch_database(spark, *tables.state())
    options = IngestOptions(tables.lexicon)
    ingest.ingest_messages(database, tables.messages, options)
    catalog.merge_catalog(database, tables.coins_file())
    for _ in range(2):
        recovery.replay_rejects(database, options)
    return recovery.recovered_mentions(database).drop("channel", "page_id")


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored and dropped crawled items per feed and day, with drops broken down by reason."""
    tables = LandedTables(spark, data_dir)
    return audits.ingest_funnel(tables.messages, *tables.state())


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constraint violation flags for each distinct staged row."""
    tables = LandedTables(spark, data_dir)
    channel_results = []
    for channel, staged in (
        (NEWS, tables.news_staging),
        (SOCIAL, tables.social_staging),
    ):
        output_path = scratch_path(spark, "validated")
        accepted, rejected = ingest.validate_staged(
            staged, channel, tables.catalog, output_path
        )
        validated = union_all(
            accepted.select(*STAGED_KEY), rejected.select(*STAGED_KEY, *VIOLATIONS)
        )
        channel_results.append(validated.selectExpr(f"'{channel}' AS channel", "*"))
    flags = union_all(*channel_results).fillna(False, list(VIOLATIONS))
    return flags.withColumn("accepted", expr(f"NOT ({' OR '.join(VIOLATIONS)})"))


def append_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load staged articles into the news table and return the inserted rows."""
    tables = LandedTables(spark, data_dir)
    database = scratch_database(spark, catalog=tables.catalog, news=tables.news)
    inserted = database.news.read_load(
        ingest.append_news(database, tables.news_staging)
    )
    return inserted.select(*STAGED_KEY, *MENTIONS[NEWS].columns).drop(
        "content", "created_at"
    )


def append_social(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load staged posts into the social table and return the inserted rows."""
    tables = LandedTables(spark, data_dir)
    database = scratch_database(spark, catalog=tables.catalog, social=tables.social)
    inserted = database.social.read_load(
        ingest.append_social(database, tables.social_staging)
    )
    return inserted.select(*STAGED_KEY, *MENTIONS[SOCIAL].columns).drop(
        "title", "content"
    )


def abort_on_first_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a strict load aborts each staged news page and how many articles it drops."""
    tables = LandedTables(spark, data_dir)
    return audits.strict_load_losses(
        tables.news_staging, NEWS, tables.catalog, tables.news
    )


def cross_coin_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each coin's URLs dropped as duplicates because they were first seen for another coin."""
    tables = LandedTables(spark, data_dir)
    return audits.cross_coin_urls(
        tables.news, tables.social, tables.news_staging, tables.social_staging
    )
