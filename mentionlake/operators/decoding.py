"""Parse raw bytes into result pages, and convert landed responses to messages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_filter,
    to_json,
    try_parse_json,
    try_validate_utf8,
    when,
)

from mentionlake.functions.json_values import (
    is_json_object,
    json_array_length,
    json_members,
)
from mentionlake.schemas import MESSAGE_KEY

# Top-level payload key that identifies the queried coin.
COIN_KEY = "currency"

OK = "ok"
UNKNOWN_TOPIC = "unknown_topic"


def parse_pages(df: DataFrame, payload_column: str = "msg_value") -> DataFrame:
    """Parse the bytes in `payload_column` as JSON, adding `page` and a parse `status`.

    The status is `ok` for a JSON object, otherwise `null_value`, `bad_utf8`, `blank`, `bad_json` or
    `not_object`.
    """
    text = try_validate_utf8(col(payload_column).cast("string"))
    status = (
        when(is_json_object("page"), OK)
        .when(isnotnull("page"), "not_object")
        .when(isnull(payload_column), "null_value")
        .when(isnull(text), "bad_utf8")
        .when(text.rlike(r"\P{IsWhite_Space}"), "bad_json")
        .otherwise("blank")
    )
    return df.withColumn("page", try_parse_json(text)).withColumn("status", status)


def item_count(topic_column: str, item_paths: Mapping[str, str]) -> Column:
    """Return the length of the item array at the topic's path in `page`, or null if there is none."""
    lengths = [
        when(col(topic_column) == topic, json_array_length("page", path))
        for topic, path in item_paths.items()
    ]
    return coalesce(*lengths, lit(None).cast("int"))


def decode_messages(messages: DataFrame, item_paths: Mapping[str, str]) -> DataFrame:
    """Return one row per distinct message with its `status` and, if valid, its `item_count`.

    `item_paths` maps each supported topic to the JSON path of its items.
    """
    pages = parse_pages(messages)
    is_unknown_topic = (col("status") == OK) & ~col("topic").isin(*item_paths)
    pages = pages.withColumn(
        "status", when(is_unknown_topic, UNKNOWN_TOPIC).otherwise(col("status"))
    )
    num_items = when(
        col("status") == OK, coalesce(item_count("topic", item_paths), lit(0))
    )
    return pages.select(
        *MESSAGE_KEY, "status", num_items.alias("item_count")
    ).distinct()


def tag_responses(responses: DataFrame) -> DataFrame:
    """Convert landed responses to messages, setting the top-level `currency` to the queried coin.

    The message time is the fetch time and the offset is the response id. If the body is not a
    JSON object, `msg_value` is null and `status` gives the reason.
    """
    other_fields = map_filter(json_members("page"), lambda key, _: key != COIN_KEY)
    coin_tag = create_map(lit(COIN_KEY), col("crypto_id").cast("variant"))
    return parse_pages(responses, "body").select(
        col("source_name").alias("topic"),
        lit(0).alias("msg_partition"),
        col("response_id").alias("msg_offset"),
        col("fetched_at").alias("msg_time"),
        lit(None).cast("binary").alias("msg_key"),
        to_json(map_concat(other_fields, coin_tag)).cast("binary").alias("msg_value"),
        "status",
    )
