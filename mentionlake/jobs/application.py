"""End-to-end pipeline, intended to be scheduled after every crawl."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mentionlake.jobs.crawl import publish_responses
from mentionlake.jobs.ingest import DUPLICATE_URL, IngestOptions, ingested_mentions
from mentionlake.jobs.snapshots import append_metrics
from mentionlake.operators.channels import count_by_entity
from mentionlake.operators.unions import union_all
from mentionlake.plans.dashboard import summary
from mentionlake.schemas import CHANNELS
from mentionlake.sources.database import Database
from mentionlake.sources.messages import FolderLog, MessageLog
from mentionlake.streaming.ingest import ingest_new_messages

# `FolderLog` uses the response id as the offset, so sorting by it restores fetch order across topics.
_FETCH_ORDER = ("fetch_date", "msg_offset", "topic", "msg_partition")


def run_pipeline(
    database: Database,
    responses: DataFrame,
    message_log: MessageLog,
    options: IngestOptions,
    as_of: datetime,
) -> DataFrame:
    """Publish landed responses, ingest new messages, append a metrics snapshot and return the coin overview.

    The overview includes counts of newly stored mentions per coin in `added_news` and `added_social`.
    """
    publish_responses(responses, message_log)
    load_ids = ingest_new_messages(database, message_log, options, _FETCH_ORDER)
    tables = database.state()
    append_metrics(database.metrics, tables, as_of)
    overview = summary(*tables, as_of)
    for channel in CHANNELS:
        added_counts = count_by_entity(
            database.mentions[channel].read_load(*load_ids), f"added_{channel}"
        )
        overview = overview.join(added_counts, "crypto_id", "left").fillna(
            0, [f"added_{channel}"]
        )
    return overview


def crawl_history(database: Database, message_log: FolderLog) -> DataFrame:
    """Count `published` messages and item outcomes (`stored`, `duplicates`, `invalid`) per crawl and source."""
    reject_status = f"IF(reason = '{DUPLICATE_URL}', 'duplicates', 'invalid')"
    inputs = (
        (message_log.read(database.spark), "'published'"),
        (ingested_mentions(database), "'stored'"),
        (database.rejects.read().filter("item_pos IS NOT NULL"), reject_status),
    )
    key_exprs = ("msg_partition AS crawl_no", "topic AS source_name")
    count_exprs = (
        f"count_if(fate = '{name}') AS {name}"
        for name in ("published", "stored", "duplicates", "invalid")
    )
    statuses = union_all(
        *(
            df.selectExpr(*key_exprs, f"{status_expr} AS fate")
            for df, status_expr in inputs
        )
    )
    return statuses.groupBy("crawl_no", "source_name").agg(*map(expr, count_exprs))
