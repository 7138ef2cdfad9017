"""Maintenance jobs for sentiment scores, engagement metrics and the daily rollup."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from mentionlake.functions.measures import exact_mean, mean_sentiment, sentiment_totals
from mentionlake.functions.times import day_of
from mentionlake.operators.channels import sentiment_text, union_channels
from mentionlake.operators.filters import filter_non_null_coin
from mentionlake.operators.sentiment import CORE_RULES, RuleSet, score_sentiment
from mentionlake.operators.unions import union_all
from mentionlake.schemas import CHANNELS, STAGED_KEY
from mentionlake.session import run_in_parallel
from mentionlake.sources.database import Database
from mentionlake.sources.table import Table
from mentionlake.sources.url_index import UrlIndex

_ENGAGEMENT_LOG = "engagement_log"


def rescore_mentions(
    database: Database, lexicon: DataFrame, rules: RuleSet = CORE_RULES
) -> DataFrame:
    """Recompute all stored sentiment scores and return a summary of the changes per channel and day.

    Each table is replaced atomically once all its new rows are written.
    """

    def rescore_channel(channel: str) -> DataFrame:
        table = database.mentions[channel]
        # The new files keep the old score in an extra column that regular readers never select.
        extended_table = Table(
            table.spark,
            table.path,
            f"{table.schema.toDDL()}, old decimal(5,4)",
            by_day=True,
        )
        partition_keys = ["fetch_day", "id"]
        # A single shuffle serves both scoring and the output file layout.
        partitioned_df = (
            table.read()
            .withColumnRenamed("sentiment_score", "old")
            .repartitionByRange(*partition_keys)
        )
        extended_table.replace(
            score_sentiment(
                partitioned_df, sentiment_text(channel), lexicon, partition_keys, rules
            )
        )
        return extended_table.read().selectExpr(
            f"'{channel}' AS channel", "fetch_day", "old", "sentiment_score AS new"
        )

    news, social = run_in_parallel(
        database.spark, *(partial(rescore_channel, name) for name in CHANNELS)
    )
    return (
        news.union(social)
        .groupBy("channel", "fetch_day")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(old IS NULL) AS filled"),
            expr("count_if(old <> new) AS changed"),
            expr("count_if(old >= 0 AND new < 0) AS to_negative"),
            expr("count_if(old < 0 AND new >= 0) AS to_positive"),
            mean_sentiment("old").alias("old_mean"),
            mean_sentiment("new").alias("new_mean"),
        )
    )


def _engagement_log_table(database: Database) -> Table:
    """Return the engagement log, with one row per upsert and URL. `turn` is the sequence number (0 for the seed).

    Every upsert, even an empty one, also writes a marker row with a null URL.
    """
    schema = (
        "url string, crypto_id bigint, score bigint, comment_count bigint, sightings bigint,"
        " first_turn bigint, turn bigint"
    )
    return database.table(_ENGAGEMENT_LOG, schema).create()


def _aggregate_latest_engagement(
    observations: DataFrame, order_by: str, *extra_exprs: str
) -> DataFrame:
    latest_exprs = (
        f"max_by({name}, {order_by}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in ("score", "comment_count")
    )
    agg_exprs = (
        f"min_by(crypto_id, {order_by}) AS crypto_id",
        *latest_exprs,
        *extra_exprs,
    )
    return observations.groupBy("url").agg(*map(expr, agg_exprs))


def _append_observations(
    log: Table, observations: DataFrame, order_by: str, sequence_num: int, load: str
) -> None:
    latest_df = _aggregate_latest_engagement(
        observations.filter("url IS NOT NULL"), order_by, "count(*) AS sightings"
    )
    with_marker_df = union_all(
        latest_df, log.spark.range(1, numPartitions=1).selectExpr("string(NULL) AS url")
    )
    log.append(
        with_marker_df.withColumns(
            {"first_turn": lit(sequence_num), "turn": lit(sequence_num)}
        ),
        load,
    )


def _aggregate_engagement_log(log: DataFrame) -> DataFrame:
    agg_exprs = (
        "sum(sightings) AS sightings",
        "min(first_turn) AS first_turn",
        "max(turn) AS turn",
    )
    return _aggregate_latest_engagement(log, "turn", *agg_exprs)


def seed_engagement(database: Database, social: DataFrame) -> None:
    """Seed the engagement log from the stored posts. No-op if it is already seeded."""
    log = _engagement_log_table(database)
    _append_observations(log, social, "id", 0, f"seed.{log.edition()}")


def upsert_engagement(database: Database, staged_df: DataFrame, batch: str) -> None:
    """Upsert engagement metrics from re-crawled posts. Idempotent per `batch` name.

    Appends one row per URL in the batch without reading existing rows; `read_engagement` merges on read.
    """
    log = _engagement_log_table(database)
    observations = staged_df.select(
        *STAGED_KEY, "url", "crypto_id", "score", "comment_count"
    ).distinct()
    order_by = f"struct({', '.join(STAGED_KEY)})"
    _append_observations(
        log, observations, order_by, log.version() + 1, f"batch.{log.edition()}.{batch}"
    )


def read_engagement(database: Database) -> DataFrame:
    """Return one row per post URL, with its first coin and its latest non-null score and comment count.

    `action` indicates how the latest upsert affected the row.
    """
    log = _engagement_log_table(database).read()
    latest_sequence_num = (
        log.filter("url IS NULL")
        .selectExpr("greatest(max(turn), 1) AS latest")
        .scalar()
    )
    action = when(col("first_turn") == latest_sequence_num, "inserted").when(
        col("turn") == latest_sequence_num, "refreshed"
    )
    return (
        _aggregate_engagement_log(log.filter("url IS NOT NULL"))
        .withColumn("action", action.otherwise("kept"))
        .drop("first_turn", "turn")
    )


def register_views(database: Database) -> None:
    """Register every table as a SQL view, plus the merged `engagement` view if the engagement log exists."""
    database.register_views()
    if Table.exists_at(database.spark, f"{database.path}/{_ENGAGEMENT_LOG}"):
        read_engagement(database).createOrReplaceTempView("engagement")


def compact_database(database: Database) -> list[str]:
    """Compact each table into a single load and return the superseded directories."""
    tables = database.stored_tables()
    for table in tables:
        table.compact(
            _aggregate_engagement_log if table.name == _ENGAGEMENT_LOG else None
        )
    return [
        path
        for table in tables
        for dataset in (table, UrlIndex(table))
        for path in dataset.superseded()
    ]


def _rollup_table(database: Database) -> Table:
    schema = (
        "channel string, crypto_id bigint, event_day date, mentions bigint,"
        " sentiment_sum decimal(25,4), scored bigint, last_fetch timestamp_ntz"
    )
    return database.table("daily_rollup", schema).create()


def merge_daily_rollup(
    database: Database, news: DataFrame, social: DataFrame, load: str
) -> None:
    """Merge newly fetched mentions into the rollup by publication date, with no cutoff for late-arriving data.

    Reads only those mentions and the existing rollup. Idempotent per `load` name.
    """
    table = _rollup_table(database)
    group_keys = ("channel", "crypto_id", "event_day")
    increment_df = (
        filter_non_null_coin(union_channels(news, social))
        .withColumn("event_day", day_of(coalesce("event_time", "fetch_date")))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("mentions"),
            *sentiment_totals(),
            F.max("fetch_date").alias("last_fetch"),
        )
    )
    merged_df = (
        table.read()
        .unionByName(increment_df)
        .groupBy(*group_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("mentions", "sentiment_sum", "scored")
            ),
            F.max("last_fetch").alias("last_fetch"),
        )
    )
    table.replace(merged_df, load)


def read_daily_rollup(database: Database) -> DataFrame:
    """Return mention counts and mean sentiment per channel, coin and publication date."""
    return (
        _rollup_table(database)
        .read()
        .select(
            "channel",
            "crypto_id",
            "event_day",
            "mentions",
            "scored",
            exact_mean("sentiment_sum", "scored").alias("avg_sentiment"),
            "last_fetch",
        )
    )
