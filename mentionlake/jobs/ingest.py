"""Ingest mentions: flatten, validate, deduplicate by URL, score, assign IDs and append.

Shared by batch and streaming ingestion. Given a `load` name, a call is idempotent: retrying it
after a crash at any point leaves the tables in the same state as one successful call.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, isnull

from mentionlake.feeds import BUILT_IN_FEEDS, Feed, social_feed
from mentionlake.functions.times import utc_now
from mentionlake.operators.channels import sentiment_text, union_channels
from mentionlake.operators.constraints import (
    VIOLATIONS,
    Validated,
    add_missing_null_columns,
    apply_defaults,
    check_rows,
    split_valid_rejected,
)
from mentionlake.operators.decoding import UNKNOWN_TOPIC
from mentionlake.operators.dedup import get_new_mentions
from mentionlake.operators.flatten import union_feeds, get_unrouted_messages
from mentionlake.operators.ordered import assign_ids
from mentionlake.operators.sentiment import CORE_RULES, RuleSet, score_sentiment
from mentionlake.operators.strict import abort_on_first_error
from mentionlake.operators.unions import union_all
from mentionlake.schemas import (
    CHANNELS,
    LINEAGE,
    MENTIONS,
    MESSAGE_KEY,
    MESSAGE_ORDER,
    NEWS,
    SOCIAL,
)
from mentionlake.scratch import materialize_and_measure, scratch_scope
from mentionlake.session import run_in_parallel
from mentionlake.sources.database import Database
from mentionlake.sources.table import new_load_name
from mentionlake.sources.url_index import UrlIndex, buckets_of

SKIP_ROW = "skip_row"
ABORT_MESSAGE = "abort_message"

DUPLICATE_URL = "duplicate_url"
ABANDONED = "abandoned"

_UNROUTED = "unrouted"


@dataclass(frozen=True)
class IngestOptions:
    """Options for ingesting mentions.

    With `on_error="skip_row"`, only the invalid or duplicate item is rejected. With `"abort_message"`,
    the rest of its page is rejected too, and `max_passes` limits the passes used to find the abort
    positions. Without a `lexicon`, rows keep their incoming sentiment score.
    """

    lexicon: DataFrame | None = None
    rules: RuleSet = CORE_RULES
    feeds: Sequence[Feed] = BUILT_IN_FEEDS
    on_error: str = SKIP_ROW
    max_passes: int | None = None

    @property
    def topics(self) -> list[str]:
        return [feed.topic for feed in self.feeds]

    def with_social_site(self, site: str) -> "IngestOptions":
        """Return a copy of these options that resolves the social feed's permalinks against `site`."""
        social = social_feed(site)
        return replace(
            self,
            feeds=[
                social if feed.topic == social.topic else feed for feed in self.feeds
            ],
        )

    def __post_init__(self):
        if self.on_error not in (SKIP_ROW, ABORT_MESSAGE):
            raise ValueError(f"on_error must be {SKIP_ROW!r} or {ABORT_MESSAGE!r}")


def _select_rows_to_store(
    checked_df: DataFrame,
    existing_df: DataFrame,
    page_keys: Sequence[str],
    options: IngestOptions,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to insert, and all rows with their rejection reason in `problem` where known."""
    if options.on_error == SKIP_ROW:
        return (
            get_new_mentions(
                checked_df.filter("problem IS NULL"),
                existing_df,
                [*page_keys, "item_pos"],
            ),
            checked_df,
        )
    with_cutoff_df = abort_on_first_error(
        checked_df, existing_df, page_keys, options.max_passes
    )
    before_cutoff_df = with_cutoff_df.filter(
        "cut_pos IS NULL OR item_pos < cut_pos"
    ).drop("cut_pos")
    problem = expr(f"IF(item_pos > cut_pos, '{ABANDONED}', problem)")
    return before_cutoff_df.filter("problem IS NULL"), with_cutoff_df.withColumn(
        "problem", problem
    )


def _build_rejects(
    annotated_df: DataFrame, stored_df: DataFrame, channel: str, row_keys: list[str]
) -> DataFrame:
    candidates_df = annotated_df.selectExpr(
        f"'{channel}' AS channel",
        *(
            name
            for name in annotated_df.columns
            if name in (*row_keys, "fetch_date", *LINEAGE)
        ),
        f"coalesce(substring_index(problem, ',', 1), '{DUPLICATE_URL}') AS reason",
        "url",
        "record",
    )
    return candidates_df.join(stored_df, row_keys, "left_anti").dropDuplicates(row_keys)


def append_mentions(
    database: Database,
    channel: str,
    df: DataFrame,
    page_keys: Sequence[str] = ("page_id",),
    options: IngestOptions = IngestOptions(),
    load: str | None = None,
) -> str:
    """Append flattened rows to a channel's table, enforcing its constraints, and return the load name.

    IDs are assigned in arrival order, defined by `page_keys` and then `item_pos`. Those columns also
    identify a row across loads. Rejected rows are written to the `rejects` table with the first
    applicable reason. Cost scales with the batch size, not the table size.
    """
    table = database.mentions[channel]
    schema = MENTIONS[channel]
    load = load or new_load_name()
    if table.has_load(load):
        return load
    row_keys = [*page_keys, "item_pos"]
    url_index = UrlIndex(table)
    if options.on_error == ABORT_MESSAGE:
        df = df.dropDuplicates(row_keys)
    with scratch_scope(database.spark):
        checked_df = check_rows(
            add_missing_null_columns(df, schema), schema, database.catalog.read()
        ).drop(*VIOLATIONS)
        materialize_checked = partial(
            materialize_and_measure, checked_df, buckets_of(checked_df)
        )
        (checked_df, buckets), first_id, _ = run_in_parallel(
            database.spark, materialize_checked, table.next_id, url_index.update
        )
        accepted_df, annotated_df = _select_rows_to_store(
            checked_df, url_index.candidates(buckets), page_keys, options
        )
        # Deduplicate and assign IDs on the keys only, so the text columns are shuffled just once for the remaining steps.
        ids_df = assign_ids(accepted_df.select(*row_keys), row_keys, first_id)
        valid_df = checked_df.filter("problem IS NULL").drop("id", "problem", "record")
        new_df = (
            valid_df.repartition(*row_keys)
            .join(ids_df, row_keys)
            .dropDuplicates(row_keys)
        )
        if options.lexicon is not None:
            new_df = score_sentiment(
                new_df,
                sentiment_text(channel),
                options.lexicon,
                row_keys,
                options.rules,
            )
        # Write the mentions last, since their load is the commit marker for the whole call.
        database.rejects.append(
            _build_rejects(annotated_df, ids_df, channel, row_keys), f"{load}.{channel}"
        )
        table.append(apply_defaults(new_df, schema, utc_now()), load)
    return load


def append_news(database: Database, staged_df: DataFrame, **kwargs) -> str:
    """Append staged articles to the news table. See `append_mentions`."""
    return append_mentions(database, NEWS, staged_df, **kwargs)


def append_social(database: Database, staged_df: DataFrame, **kwargs) -> str:
    """Append staged posts to the social table. See `append_mentions`."""
    return append_mentions(database, SOCIAL, staged_df, **kwargs)


def ingest_messages(
    database: Database,
    messages: DataFrame,
    options: IngestOptions,
    load: str | None = None,
    order_by: Sequence[str] = MESSAGE_ORDER,
) -> str:
    """Ingest the items of raw messages into the mention tables, and return the load name.

    Bad messages never fail the job: those that are undecodable or have an unknown topic go to `rejects`.
    """
    load = load or new_load_name()

    def ingest_channel(channel: str) -> None:
        feeds = [feed for feed in options.feeds if feed.channel == channel]
        append_mentions(
            database, channel, union_feeds(messages, feeds), order_by, options, load
        )

    def reject_unknown_topics() -> None:
        unrouted_df = get_unrouted_messages(messages, options.feeds).selectExpr(
            "msg_time AS fetch_date", *MESSAGE_KEY, f"'{UNKNOWN_TOPIC}' AS reason"
        )
        database.rejects.append(unrouted_df.distinct(), f"{load}.{_UNROUTED}")

    channels = sorted({feed.channel for feed in options.feeds})
    run_in_parallel(
        database.spark,
        *(partial(ingest_channel, c) for c in channels),
        reject_unknown_topics,
    )
    return load


def validate_staged(
    staged_df: DataFrame, channel: str, catalog: DataFrame, output_dir: str
) -> Validated:
    """Validate distinct staged rows without loading them, and return valid and rejected rows separately.

    Both are written in one pass to the new directory `output_dir`, as partitions `accepted=true` and `accepted=false`.
    """
    checked_df = check_rows(staged_df.distinct(), MENTIONS[channel], catalog)
    checked_df = checked_df.withColumn("accepted", isnull("problem"))
    checked_df.write.parquet(output_dir, partitionBy="accepted")
    return split_valid_rejected(
        staged_df.sparkSession.read.schema(checked_df.schema).parquet(output_dir)
    )


def ingested_mentions(database: Database) -> DataFrame:
    """Return the mentions of both channels that were ingested from messages, with their message log positions."""
    mentions = union_channels(database.news.read(), database.social.read())
    mention_cols = (
        "channel",
        "id",
        "crypto_id",
        "fetch_date",
        "item_id",
        "url",
        "sentiment_score",
    )
    return mentions.filter("topic IS NOT NULL").select(
        *MESSAGE_KEY, "item_pos", *mention_cols
    )


def read_rejects(database: Database, *loads: str) -> DataFrame:
    """Return the messages and items rejected by the given loads, each with its `reason`."""
    return database.rejects.read_load(
        *(f"{load}.{suffix}" for load in loads for suffix in (*CHANNELS, _UNROUTED))
    )


def find_abort_causes(database: Database, *loads: str) -> DataFrame:
    """Return the item that caused each message to be aborted, for loads run in `abort_message` mode."""
    return read_rejects(database, *loads).filter(
        f"item_pos IS NOT NULL AND reason <> '{ABANDONED}'"
    )


def load_report(database: Database, *loads: str) -> DataFrame:
    """Count the rows of the given loads by channel and outcome (`stored` or the rejection reason)."""
    stored_dfs = (
        table.read_load(*loads).selectExpr(
            f"'{channel}' AS channel", "'stored' AS outcome"
        )
        for channel, table in database.mentions.items()
    )
    rejected_df = read_rejects(database, *loads).selectExpr(
        "channel", "reason AS outcome"
    )
    outcome_counts = (
        union_all(*stored_dfs, rejected_df).groupBy("channel", "outcome").count()
    )
    return outcome_counts.orderBy("channel", desc("count"))
