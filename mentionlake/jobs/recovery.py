"""Replay mentions that were rejected for an unknown coin that has since been added to the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, get_json_object, lit, struct

from mentionlake.functions.times import utc_now
from mentionlake.jobs.ingest import IngestOptions, append_mentions, read_rejects
from mentionlake.operators.constraints import check_foreign_key, parse_rejected_records
from mentionlake.operators.unions import union_all
from mentionlake.schemas import CHANNELS, LINEAGE, MENTIONS, MESSAGE_ORDER, ddl
from mentionlake.scratch import materialize_and_measure, scratch_scope
from mentionlake.sources.database import Database
from mentionlake.sources.table import Table

STORED = "stored"

_ITEM_COLUMN_TYPES = {"channel": "string", "fetch_date": "timestamp_ntz", **LINEAGE}


def _replays_table(database: Database) -> Table:
    return database.table(
        "replays", ddl({**_ITEM_COLUMN_TYPES, "outcome": "string", "id": "bigint"})
    ).create()


def reject_outcomes(database: Database) -> DataFrame:
    """Return every rejected item with its `outcome`: the replay result, or else the rejection reason.

    Successfully replayed items also have their mention `id`.
    """
    join_key = struct(*_ITEM_COLUMN_TYPES).alias("item")
    replayed_df = _replays_table(database).read().select(join_key, "outcome", "id")
    return (
        database.rejects.read()
        .filter("item_pos IS NOT NULL")
        .select("*", join_key)
        .join(replayed_df, "item", "left")
        # A failed replay writes a second reject row for the same item; exclude it to avoid double counting.
        .filter("NOT reason <=> outcome")
        .withColumn("outcome", coalesce("outcome", "reason"))
        .drop("item")
    )


def replay_rejects(
    database: Database, options: IngestOptions = IngestOptions()
) -> None:
    """Replay `unknown_coin` rejects whose coin is now in the catalog, in arrival order.

    Outcomes are recorded in the `replays` table, so each item is replayed once even if the job is interrupted.
    """
    replays_table = _replays_table(database)
    pending_df = reject_outcomes(database).filter("outcome = 'unknown_coin'")
    pending_df = pending_df.withColumn(
        "crypto_id", get_json_object("record", "$.crypto_id").cast("bigint")
    )
    origins = {
        "messages": ("topic IS NOT NULL", MESSAGE_ORDER),
        "staged": ("topic IS NULL", ("page_id",)),
    }
    with scratch_scope(database.spark):
        replayable_df = check_foreign_key(pending_df, database.catalog.read()).filter(
            "NOT unknown_coin"
        )
        channel_origins = expr(
            "collect_set((channel, IF(topic IS NULL, 'staged', 'messages')))"
        )
        replayable_df, channel_origins = materialize_and_measure(
            replayable_df.select("channel", *LINEAGE, "record"), channel_origins
        )
        outcomes = []
        for channel, origin in sorted(channel_origins):
            (condition, page_keys), load = (
                origins[origin],
                f"replay.{replays_table.version()}.{channel}.{origin}",
            )
            batch_df = replayable_df.filter(
                f"channel = '{channel}' AND {condition}"
            ).drop("channel")
            append_mentions(
                database,
                channel,
                parse_rejected_records(batch_df, MENTIONS[channel], utc_now()),
                page_keys,
                options,
                load,
            )
            stored_df = database.mentions[channel].read_load(load)
            outcomes.append(
                stored_df.withColumns({"channel": lit(channel), "outcome": lit(STORED)})
            )
            outcomes.append(
                read_rejects(database, load).withColumnRenamed("reason", "outcome")
            )
        if outcomes:
            replays_table.append(union_all(*outcomes))


def recovered_mentions(database: Database) -> DataFrame:
    """Return `reject_outcomes` enriched with the coin, fetch time, URL and score of each recovered mention."""
    mention_cols = ("id", "crypto_id", "fetch_date", "url", "sentiment_score")
    mentions = union_all(
        *(
            database.mentions[c].read().selectExpr(f"'{c}' AS channel", *mention_cols)
            for c in CHANNELS
        )
    )
    outcomes = reject_outcomes(database).select("channel", *LINEAGE, "outcome", "id")
    return union_all(
        outcomes.filter("id IS NULL"), outcomes.join(mentions, ["channel", "id"])
    )
