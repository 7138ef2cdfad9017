"""Ingestion audits: message volume, latency and data loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, lit, row_number

from mentionlake.feeds import BUILT_IN_FEEDS, Feed
from mentionlake.functions.times import day_of, interval_to_seconds
from mentionlake.operators.channels import union_channels
from mentionlake.operators.constraints import check_rows
from mentionlake.operators.dedup import flag_known_urls
from mentionlake.operators.flatten import MALFORMED, NO_ITEMS, flatten_feed
from mentionlake.operators.ordered import add_running_aggregates
from mentionlake.operators.percentiles import exact_percentiles
from mentionlake.operators.strict import abort_on_first_error
from mentionlake.operators.unions import union_all
from mentionlake.schemas import MENTIONS, NEWS, SOCIAL, STAGED_KEY
from mentionlake.scratch import materialize

_SECONDS_PER_DAY = 86_400


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report redeliveries, offset gaps, out-of-order messages and the next offset per topic partition."""
    partition_keys = ["topic", "msg_partition"]
    deduplicated = messages.groupBy(*partition_keys, "msg_offset").agg(
        F.min("msg_time").alias("msg_time"), count("*").alias("deliveries")
    )
    running_maxima = {"previous_offset": "msg_offset", "latest_time": "msg_time"}
    metrics = {
        "messages": "count(*)",
        "redelivered": "sum(deliveries - 1)",
        "first_offset": "min(msg_offset)",
        "next_offset": "max(msg_offset) + 1",
        "missing_offsets": "max(msg_offset) - min(msg_offset) + 1 - count(*)",
        "gaps": "count_if(msg_offset > previous_offset + 1)",
        "out_of_order": "count_if(msg_time < latest_time)",
    }
    return (
        add_running_aggregates(
            deduplicated, partition_keys, ["msg_offset"], maxima=running_maxima
        )
        .groupBy(*partition_keys)
        .agg(*(expr(f"{expression} AS {name}") for name, expression in metrics.items()))
    )


def ingest_funnel(
    messages: DataFrame,
    catalog: DataFrame,
    news: DataFrame,
    social: DataFrame,
    feeds: Sequence[Feed] = BUILT_IN_FEEDS,
) -> DataFrame:
    """Dry-run ingestion and count, per topic and day, the items it would store or drop, by reason."""
    validated = union_all(
        *(
            check_rows(
                flatten_feed(messages, feed), MENTIONS[feed.channel], catalog
            ).selectExpr(
                f"'{feed.channel}' AS channel",
                "topic",
                "fetch_date",
                "item_pos",
                "problem",
                "IF(problem IS NULL, url, NULL) AS url",
            )
            for feed in feeds
        )
    )
    count_conditions = {
        "messages": "coalesce(item_pos, 0) = 0",
        "unreadable": f"item_pos IS NULL AND problem <> '{NO_ITEMS}'",
        "items": "item_pos IS NOT NULL",
        "malformed": f"problem = '{MALFORMED}'",
        "invalid": f"item_pos IS NOT NULL AND problem <> '{MALFORMED}'",
    }
    # Pre-aggregate each URL to one row per topic and day, however often it was crawled.
    url_counts = materialize(
        validated.groupBy(
            "channel", "url", "topic", day_of("fetch_date").alias("msg_day")
        ).agg(
            F.min("fetch_date").alias("first_seen"),
            expr("count_if(problem IS NULL) AS valid"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
        )
    )
    url_keys = ["channel", "url"]
    stored_urls = union_channels(news, social).select(*url_keys).distinct()
    known_urls = stored_urls.join(url_counts, url_keys, "left_semi").withColumn(
        "known", lit(True)
    )
    arrival_rank = row_number().over(
        Window.partitionBy(*url_keys).orderBy("first_seen", "topic")
    )
    return (
        url_counts.join(known_urls, url_keys, "left")
        .withColumn("turn", arrival_rank)
        .withColumn("known_url", expr("IF(known, valid, 0)"))
        .withColumn(
            "stored", expr("IF(url IS NULL, valid, int(known IS NULL AND turn = 1))")
        )
        .withColumn("repeated_url", expr("valid - known_url - stored"))
        .groupBy("topic", "msg_day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*count_conditions, "known_url", "repeated_url", "stored")
            )
        )
    )


def strict_load_losses(
    staged: DataFrame, channel: str, catalog: DataFrame, existing: DataFrame
) -> DataFrame:
    """Report where a strict load would abort each staged page and how many rows it would drop.

    `lost_count` counts the dropped rows that are valid and would not otherwise reach the table.
    """
    validated = check_rows(staged, MENTIONS[channel], catalog).select(
        *STAGED_KEY, "url", "problem"
    )
    items = materialize(
        abort_on_first_error(materialize(validated.distinct()), existing, ["page_id"])
    )
    is_stored = "cut_pos IS NULL OR item_pos < cut_pos"
    final_urls = existing.select("url").union(items.filter(is_stored).select("url"))
    return (
        flag_known_urls(items, final_urls, STAGED_KEY)
        .groupBy("page_id", "cut_pos")
        .agg(
            expr(
                "bool_or(problem IS NOT NULL) FILTER (WHERE item_pos = cut_pos) AS invalid"
            ),
            expr(f"count_if({is_stored}) AS stored_count"),
            expr("count_if(item_pos > cut_pos) AS dropped_count"),
            expr(
                "count_if(item_pos > cut_pos AND problem IS NULL AND NOT known) AS lost_count"
            ),
        )
        .selectExpr(
            "page_id",
            "cut_pos",
            "CASE WHEN invalid THEN 'invalid' WHEN NOT invalid THEN 'duplicate' END AS cut_reason",
            "stored_count",
            "dropped_count",
            "lost_count",
        )
    )


def cross_coin_urls(
    news: DataFrame,
    social: DataFrame,
    news_staging: DataFrame,
    social_staging: DataFrame,
) -> DataFrame:
    """Count the URLs each coin loses in deduplication to the coin they were first seen for."""
    stored_order = "struct(0 AS source, id AS major, 0 AS minor) AS turn"
    staged_order = "struct(1 AS source, page_id AS major, item_pos AS minor) AS turn"
    occurrences = union_all(
        union_channels(news, social).selectExpr(
            "channel", "url", "crypto_id", stored_order
        ),
        news_staging.selectExpr(
            f"'{NEWS}' AS channel", "url", "crypto_id", staged_order
        ),
        social_staging.selectExpr(
            f"'{SOCIAL}' AS channel", "url", "crypto_id", staged_order
        ),
    ).dropna(subset=["url", "crypto_id"])
    # Deduplicate each URL to one row per coin, however often it was seen.
    first_occurrences = occurrences.groupBy("channel", "url", "crypto_id").agg(
        F.min("turn").alias("turn")
    )
    owner_id = first("crypto_id").over(
        Window.partitionBy("channel", "url").orderBy("turn")
    )
    return (
        first_occurrences.select(
            "channel", owner_id.alias("owner_id"), expr("crypto_id AS other_id"), "url"
        )
        .filter("owner_id <> other_id")
        .groupBy("channel", "owner_id", "other_id")
        .agg(count("*").alias("urls"), F.min("url").alias("first_url"))
    )


def fetch_lag(news: DataFrame, social: DataFrame) -> DataFrame:
    """Report the lag in seconds between publication and fetch, per channel and fetch day."""
    keys = ["channel", "fetch_day"]
    lags = union_channels(news, social).select(
        "channel",
        day_of("fetch_date").alias("fetch_day"),
        interval_to_seconds(col("fetch_date") - col("event_time")).alias("lag"),
    )
    lag_stats = lags.groupBy(*keys).agg(
        expr("count(*) AS mentions"),
        expr("count_if(lag IS NULL) AS undated"),
        expr("count_if(lag < 0) AS ahead"),
        expr(f"count_if(lag > {_SECONDS_PER_DAY}) AS over_a_day"),
        expr("max(lag) AS max"),
    )
    percentiles = exact_percentiles(
        lags, keys, "lag", {"p50": 50, "p95": 95}, bucket_width=30
    )
    return lag_stats.join(percentiles, keys, "left").selectExpr(
        *lag_stats.drop("max").columns,
        *(f"double({name}) AS {name}_seconds" for name in ("p50", "p95", "max")),
    )
