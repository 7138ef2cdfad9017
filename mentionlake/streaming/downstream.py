"""Build the live table and alert jobs that stream from a database's mention tables and write back to it."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql.streaming import DataStreamWriter

from mentionlake.sources.database import Database
from mentionlake.sources.files import Files
from mentionlake.streaming import alerts, live_tables


class LiveJob(NamedTuple):
    """A streaming job definition. `start` takes the `inputs`, the output `tables` and a checkpoint, in order."""

    start: Callable[..., DataStreamWriter]
    inputs: tuple[str, ...]
    tables: Mapping[str, str]


_BOTH_CHANNELS = ("news", "social")
_DAY_PARTITIONED_TABLES = {"seen_urls"}

# Keyed by the name of the table each job maintains.
LIVE_JOBS = {
    "daily_counts": LiveJob(
        live_tables.stream_daily_counts,
        ("social",),
        {"daily_counts": live_tables.DAILY_COUNTS_SCHEMA},
    ),
    "sliding_metrics": LiveJob(
        live_tables.stream_sliding_metrics,
        _BOTH_CHANNELS,
        {"sliding_metrics": live_tables.SLIDING_METRICS_SCHEMA},
    ),
    "overview": LiveJob(
        live_tables.stream_summary,
        ("catalog", *_BOTH_CHANNELS),
        {"overview": live_tables.OVERVIEW_SCHEMA},
    ),
    "lead_changes": LiveJob(
        alerts.stream_top_post,
        ("social",),
        {"lead_changes": alerts.LEAD_CHANGES_SCHEMA},
    ),
    "mood_flips": LiveJob(
        alerts.stream_sentiment_flips,
        ("social",),
        {
            "daily_mood": alerts.DAILY_SENTIMENT_SCHEMA,
            "mood_flips": alerts.SENTIMENT_FLIPS_SCHEMA,
        },
    ),
    "article_shares": LiveJob(
        alerts.stream_article_shares,
        _BOTH_CHANNELS,
        {"seen_urls": alerts.SEEN_URLS_SCHEMA, "article_shares": alerts.SHARES_SCHEMA},
    ),
}


def edition(job_name: str, database: Database) -> str:
    """Return an identifier that changes whenever a job input is rewritten, e.g. by a rescore or reset."""
    return "edition-" + "-".join(
        str(getattr(database, name).edition()) for name in LIVE_JOBS[job_name].inputs
    )


def build_live_job(
    job_name: str, database: Database, checkpoint: str
) -> DataStreamWriter:
    """Build the job that maintains the `job_name` table from existing and incoming mentions.

    A new checkpoint or `edition` truncates the job's tables and triggers a full rebuild.
    """
    job = LIVE_JOBS[job_name]
    checkpoint_dir = f"{checkpoint}/{edition(job_name, database)}"
    tables = [
        database.table(name, schema, name in _DAY_PARTITIONED_TABLES).create()
        for name, schema in job.tables.items()
    ]
    if not Files(database.spark, checkpoint_dir).exists(checkpoint_dir):
        for table in tables:
            table.truncate()
    inputs = (
        (
            database.catalog.read()
            if name == "catalog"
            else database.mentions[name].subscribe(checkpoint_dir)
        )
        for name in job.inputs
    )
    return job.start(*inputs, *tables, checkpoint_dir)
