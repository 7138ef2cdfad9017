"""Crawl request planning and monitoring."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    row_number,
    struct,
)

from mentionlake.feeds import DECLARED_FEEDS, Feed, item_paths
from mentionlake.functions.text import search_url
from mentionlake.operators.decoding import OK, item_count, parse_pages
from mentionlake.operators.skew import salted_join
from mentionlake.scratch import materialize

_HTTP_OK = 200


def request_manifest(sources: DataFrame, coins: DataFrame) -> DataFrame:
    """Build a search request for every configured source and coin, numbered in file order.

    The arguments come from `read_sources` and `read_catalog`. Incomplete entries are skipped.
    """
    valid_sources = sources.dropna(subset=["name", "url"])
    source_array = valid_sources.agg(
        collect_list(struct("entry_no", "name", "url"))
    ).scalar()
    requests = (
        coins.dropna(subset=["crypto_id", "name"])
        .withColumn("sources", source_array)
        .withColumn("source", explode("sources"))
    )
    file_order = Window.orderBy("source.entry_no", "entry_no")
    return requests.select(
        row_number().over(file_order).cast("bigint").alias("request_no"),
        col("source.name").alias("topic"),
        "crypto_id",
        search_url("source.url", "name").alias("request_url"),
    )


def feed_health(
    responses: DataFrame, feeds: Iterable[Feed] = DECLARED_FEEDS
) -> DataFrame:
    """Count HTTP failures, parse outcomes and items per source and hour.

    Response bodies are parsed regardless of HTTP status.
    """
    fetch_hour = "CAST(to_date(fetched_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(fetched_at))"
    count_conditions = {
        "responses": "true",
        "http_failures": f"NOT http_status <=> {_HTTP_OK}",
        "unreadable": f"status <> '{OK}'",
        "no_envelope": f"status = '{OK}' AND length IS NULL",
        "empty_pages": "length = 0",
        "full_pages": "length > 0",
    }
    return (
        parse_pages(responses, "body")
        .withColumn("length", item_count("source_name", item_paths(feeds)))
        .groupBy("source_name", expr(f"{fetch_hour} AS fetch_hour"))
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
            expr("coalesce(sum(length), 0) AS items"),
        )
    )


def crawl_retry_list(
    sources: DataFrame, coins: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the configured source and coin pairs that were never fetched or whose last attempt failed."""
    keys = ["source_name", "crypto_id"]
    source_names = sources.agg(collect_set("name")).scalar()
    expected_pairs = (
        coins.dropna(subset=["crypto_id", "name"])
        .select("crypto_id")
        .distinct()
        .withColumn("sources", source_names)
        .select(explode("sources").alias("source_name"), "crypto_id")
    )
    attempts = responses.withColumn("attempt", struct("fetched_at", "response_id"))
    latest_successes = (
        parse_pages(attempts.filter(f"http_status = {_HTTP_OK}"), "body")
        .groupBy(*keys)
        .agg(expr(f"max(attempt) FILTER (WHERE status = '{OK}') AS success"))
    )
    attempt_stats = (
        salted_join(
            attempts.select(*keys, "attempt"),
            materialize(latest_successes),
            keys,
            "left",
        )
        .groupBy(*keys)
        .agg(
            expr("count(*) AS attempts"),
            expr("count_if(success IS NULL OR attempt > success) AS failures_in_a_row"),
            expr("max(success.fetched_at) AS last_success"),
        )
    )
    return (
        expected_pairs.join(attempt_stats, keys, "left")
        .fillna(0, ["attempts", "failures_in_a_row"])
        .filter("attempts = 0 OR failures_in_a_row > 0")
        .selectExpr(
            *keys,
            "IF(attempts = 0, 'never_fetched', 'last_failed') AS reason",
            "attempts",
            "failures_in_a_row",
            "last_success",
        )
    )
