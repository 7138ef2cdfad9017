"""Data quality checks for feed payloads and the mention tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from mentionlake.feeds import DECLARED_FEEDS, Feed, Field
from mentionlake.functions.json_values import is_json_object, json_field, json_type
from mentionlake.functions.measures import count_distinct_mentions, ratio
from mentionlake.functions.text import canonical_url, concat_null_as_empty
from mentionlake.operators.channels import count_by_entity, union_channels
from mentionlake.operators.coin_names import find_coin_occurrences
from mentionlake.operators.constraints import check_rows
from mentionlake.operators.decoding import parse_pages
from mentionlake.operators.filters import filter_non_null_coin
from mentionlake.operators.flatten import COIN_FIELD, explode_items, route_messages
from mentionlake.operators.unions import union_all
from mentionlake.schemas import MENTIONS, NEWS, SOCIAL


def payload_drift(
    messages: DataFrame, feeds: Iterable[Feed] = DECLARED_FEEDS
) -> DataFrame:
    """Count total and malformed items per topic, field and JSON type, with first and last seen times.

    When a source changes its schema, this shows which field drifted. The checked fields include parent
    objects, the message's coin, and the item itself, reported as `(item)`.
    """

    def build_check(name: str, raw: Column, is_malformed: Column) -> Column:
        return struct(
            lit(name).alias("field"),
            json_type(raw).alias("json_type"),
            is_malformed.alias("broken"),
        )

    def check_field(parent: str, field: Field) -> Column:
        raw = json_field(parent, field.path)
        return build_check(field.path, raw, field.is_broken(raw, field.read(raw)))

    def check_container(path: str) -> Column:
        raw = json_field("item", path)
        return build_check(path, raw, raw.isNotNull() & ~is_json_object(raw))

    def check_feed(feed: Feed) -> DataFrame:
        pages = parse_pages(route_messages(messages, feed)).withColumn(
            "coin", check_field("page", COIN_FIELD)
        )
        item_checks = array(
            build_check("(item)", col("item"), ~is_json_object("item")), "coin"
        )
        field_checks = array(
            *map(check_container, feed.containers),
            *(check_field("item", f) for f in feed.fields.values()),
        )
        checks = concat(
            item_checks, when(is_json_object("item"), field_checks).otherwise(array())
        )
        items = explode_items(pages, feed.items).filter("item_pos IS NOT NULL")
        return items.select("topic", "msg_time", inline(checks))

    return (
        union_all(*map(check_feed, feeds))
        .groupBy("topic", "field", "json_type")
        .agg(
            count("*").alias("items"),
            count_if("broken").alias("malformed"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )


def table_integrity(
    catalog: DataFrame, news: DataFrame, social: DataFrame
) -> DataFrame:
    """Count the rows that violate each constraint, per mention table.

    Ingestion enforces these constraints but file storage does not, so run this after an import or a restore.
    """

    def count_violations(channel: str, mentions: DataFrame) -> DataFrame:
        return check_rows(mentions, MENTIONS[channel], catalog).select(
            lit(channel).alias("channel"),
            count("*").alias("row_count"),
            *(
                count_if(rule).alias(rule)
                for rule in ("missing_required", "too_long", "unknown_coin")
            ),
            expr("count_if(abs(sentiment_score) > 1) AS impossible_scores"),
            (count("id") - count_distinct_mentions("id")).alias("repeated_ids"),
            (count("url") - count_distinct_mentions("url")).alias("repeated_urls"),
        )

    return count_violations(NEWS, news).union(count_violations(SOCIAL, social))


def url_variants(news: DataFrame, social: DataFrame) -> DataFrame:
    """Find pages stored under multiple variants of one canonical URL, which URL deduplication misses."""
    return (
        union_channels(news, social)
        .filter("url IS NOT NULL")
        .groupBy("channel", canonical_url("url").alias("canonical_url"))
        .agg(
            count_distinct_mentions("url").alias("spellings"),
            count("*").alias("mentions"),
            F.min("id").alias("first_id"),
        )
        .filter("spellings > 1")
    )


def search_precision(
    catalog: DataFrame, news: DataFrame, social: DataFrame
) -> DataFrame:
    """For each coin, count the mentions whose text names it and those that name only other coins.

    A low `precision` means that the coin's name is a poor search term and its metrics are unreliable.
    """
    mentions = filter_non_null_coin(union_channels(news, social))
    keys = ["channel", "id", "crypto_id"]
    match_counts = (
        find_coin_occurrences(
            mentions, keys, concat_null_as_empty(" ", "title", "content"), catalog
        )
        .groupBy(*keys)
        .agg(expr("bool_or(named_id = crypto_id) AS on_topic"))
        .groupBy("crypto_id")
        .agg(
            expr("count_if(on_topic) AS naming_it"),
            expr("count_if(NOT on_topic) AS naming_others"),
        )
    )
    return (
        count_by_entity(mentions)
        .join(match_counts, "crypto_id", "left")
        .fillna(0)
        .withColumn("precision", ratio("naming_it", "mentions"))
    )
