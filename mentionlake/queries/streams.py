"""Queries that run the streaming jobs by replaying the landed tables in `batches` micro-batches."""

from datetime import datetime
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mentionlake.functions.measures import count_distinct_mentions
from mentionlake.jobs.ingest import IngestOptions, ingested_mentions
from mentionlake.operators.channels import union_channels
from mentionlake.plans.metrics import MEASURES
from mentionlake.queries.defaults import scratch_database, create_scratch_table
from mentionlake.scratch import scratch_path
from mentionlake.session import run_in_parallel
from mentionlake.sources.database import Database
from mentionlake.sources.landed import LandedTables
from mentionlake.streaming import alerts, ingest, live_tables
from mentionlake.streaming.replay import Replay
from mentionlake.streaming.service import small_state

_SIMULATED_CRASH_MESSAGE = (
    "recovery drill: stopping before the batch's progress is recorded"
)


def _new_checkpoint_path(spark: SparkSession) -> str:
    return scratch_path(spark, "checkpoint")


def _setup_ingest_replay(
    spark: SparkSession, data_dir: str, **replay_kwargs
) -> tuple[Replay, Database, IngestOptions]:
    """Return a message log replay, a copy of the stored tables to ingest into, and ingest options."""
    tables = LandedTables(spark, data_dir)
    replay, database = run_in_parallel(
        spark,
        partial(Replay, [tables.messages], "msg_time", **replay_kwargs),
        partial(scratch_database, spark, *tables.state()),
    )
    return replay, database, IngestOptions(tables.lexicon)


def stream_ingest(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Ingest the message stream and return the rows inserted into both mention tables."""
    replay, database, options = _setup_ingest_replay(spark, data_dir, slices=batches)
    replay.run(
        ingest.stream_ingest(
            *replay.streams, database, options, _new_checkpoint_path(spark)
        )
    )
    return ingested_mentions(database)


def _simulate_crash(_batch: DataFrame, _load: str) -> None:
    raise InterruptedError(_SIMULATED_CRASH_MESSAGE)


def stream_resume(
    spark: SparkSession, data_dir: str, crash_at: datetime = datetime(2024, 2, 2, 18)
) -> DataFrame:
    """Simulate an ingestion crash, resume from the checkpoint twice and return daily row counts."""
    replay, database, options = _setup_ingest_replay(spark, data_dir, cuts=[crash_at])
    ingest_args = (*replay.streams, database, options, _new_checkpoint_path(spark))
    try:
        replay.run(
            ingest.stream_ingest(*ingest_args, after_batch=_simulate_crash), slices=1
        )
    except StreamingQueryException as exc:
        if _SIMULATED_CRASH_MESSAGE not in str(exc):
            raise
    for _ in range(2):
        replay.run(ingest.stream_ingest(*ingest_args))
    return (
        union_channels(database.news.read(), database.social.read())
        .groupBy("channel", "fetch_day")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(url IS NULL) AS null_urls"),
            count_distinct_mentions("url").alias("distinct_urls"),
            count_distinct_mentions("id").alias("distinct_ids"),
        )
    )


def stream_metrics(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Return the metric snapshots taken whenever the ingest stream is idle for over an hour."""
    replay, database, options = _setup_ingest_replay(spark, data_dir, slices=batches)
    snapshots = ingest.QuietSpellSnapshots(database)
    replay.run(
        snapshots.stream_metrics(*replay.streams, options, _new_checkpoint_path(spark))
    )
    snapshots.take_due(silent_until=datetime.max)
    return database.metrics.read().select("crypto_id", "end_time", *MEASURES)


def stream_dedup(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Deduplicate the stream of staged articles, returning the first occurrence of each new URL."""
    tables = LandedTables(spark, data_dir)
    sink = create_scratch_table(spark, ingest.FIRST_SIGHTINGS_SCHEMA)
    replay = Replay(
        [tables.news_staging.select(*sink.schema.names)], "page_id", batches
    )
    replay.run(
        ingest.stream_dedup(
            *replay.streams, tables.news, sink, _new_checkpoint_path(spark)
        )
    )
    return sink.read()


def stream_daily_counts(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Compute streaming post counts per coin and creation date."""
    columns = ("crypto_id", "fetch_date", "created_at", "sentiment_score")
    replay = Replay(
        [LandedTables(spark, data_dir).social.select(*columns)], "fetch_date", batches
    )
    daily_counts = create_scratch_table(spark, live_tables.DAILY_COUNTS_SCHEMA)
    with small_state(spark):
        replay.run(
            live_tables.stream_daily_counts(
                *replay.streams, daily_counts, _new_checkpoint_path(spark)
            )
        )
    return daily_counts.read()


def _build_metrics_replay(tables: LandedTables, batches: int) -> Replay:
    columns = ("crypto_id", "fetch_date", "sentiment_score")
    sources = [
        tables.news.select(*columns),
        tables.social.select(*columns, "score", "comment_count"),
    ]
    return Replay(sources, "fetch_date", batches)


def stream_sliding_metrics(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Compute streaming metrics per coin over a 24-hour window that slides every six hours."""
    replay = _build_metrics_replay(LandedTables(spark, data_dir), batches)
    metrics = create_scratch_table(spark, live_tables.SLIDING_METRICS_SCHEMA)
    with small_state(spark):
        replay.run(
            live_tables.stream_sliding_metrics(
                *replay.streams, metrics, _new_checkpoint_path(spark)
            )
        )
    return metrics.read()


def stream_summary(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Compute the streaming all-time overview per coin, restarting the job between batches."""
    tables = LandedTables(spark, data_dir)
    replay = _build_metrics_replay(tables, batches)
    overview = create_scratch_table(spark, live_tables.OVERVIEW_SCHEMA)
    checkpoint_path = _new_checkpoint_path(spark)
    with small_state(spark):
        replay.run(
            live_tables.stream_summary(
                tables.catalog, *replay.streams, overview, checkpoint_path
            )
        )
    return overview.read()


def stream_crawl_sessions(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Sessionize the message stream into crawl runs per topic."""
    replay = Replay([LandedTables(spark, data_dir).messages], "msg_time", batches)
    activity = create_scratch_table(spark, live_tables.CRAWL_ACTIVITY_SCHEMA)
    seen_messages = create_scratch_table(
        spark, live_tables.SEEN_MESSAGES_SCHEMA, by_day=True
    )
    replay.run(
        live_tables.stream_crawl_activity(
            *replay.streams, seen_messages, activity, _new_checkpoint_path(spark)
        )
    )
    return live_tables.crawl_sessions(activity.read())


def stream_top_post(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Return each post that became the highest-scoring post for its coin."""
    columns = ("id", "crypto_id", "fetch_date", "score", "is_post")
    replay = Replay(
        [LandedTables(spark, data_dir).social.select(*columns)], "fetch_date", batches
    )
    sink = create_scratch_table(spark, alerts.LEAD_CHANGES_SCHEMA)
    replay.run(
        alerts.stream_top_post(*replay.streams, sink, _new_checkpoint_path(spark))
    )
    return sink.read()


def stream_sentiment_flips(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Return the days on which a coin's social sentiment changed polarity."""
    columns = ("crypto_id", "fetch_date", "sentiment_score")
    replay = Replay(
        [LandedTables(spark, data_dir).social.select(*columns)], "fetch_date", batches
    )
    daily_sentiment = create_scratch_table(spark, alerts.DAILY_SENTIMENT_SCHEMA)
    sink = create_scratch_table(spark, alerts.SENTIMENT_FLIPS_SCHEMA)
    with small_state(spark):
        replay.run(
            alerts.stream_sentiment_flips(
                *replay.streams, daily_sentiment, sink, _new_checkpoint_path(spark)
            )
        )
    alerts.append_sentiment_flips(daily_sentiment, sink, include_latest_day=True)
    return sink.read()


def stream_article_shares(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Join articles to the posts that link to them, where the fetch times are within two days."""
    tables = LandedTables(spark, data_dir)
    news = tables.news.select("id", "crypto_id", "fetch_date", "url")
    social = tables.social.select("id", "fetch_date", "content", "score")
    replay = Replay([news, social], "fetch_date", batches)
    seen_urls = create_scratch_table(spark, alerts.SEEN_URLS_SCHEMA, by_day=True)
    sink = create_scratch_table(spark, alerts.SHARES_SCHEMA)
    replay.run(
        alerts.stream_article_shares(
            *replay.streams, seen_urls, sink, _new_checkpoint_path(spark)
        )
    )
    return sink.read()
