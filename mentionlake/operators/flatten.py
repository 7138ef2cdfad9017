"""Flatten messages containing result pages into one row per item."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    posexplode_outer,
    struct,
    when,
)

from mentionlake.feeds import Feed, Field
from mentionlake.functions.json_values import (
    is_json_object,
    json_array,
    json_field,
    json_integer,
)
from mentionlake.operators.decoding import COIN_KEY, OK, parse_pages
from mentionlake.operators.unions import union_all
from mentionlake.schemas import MESSAGE_KEY

MALFORMED = "malformed"
NO_ITEMS = "no_items"

COIN_FIELD = Field(COIN_KEY, json_integer, may_be_absent=False)


def route_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Keep messages whose topic exactly matches the feed's, and deduplicate redeliveries.

    The shuffle also parallelizes parsing, which would otherwise be limited by the log's partition count.
    """
    return messages.filter(col("topic") == feed.topic).dropDuplicates(list(MESSAGE_KEY))


def get_unrouted_messages(messages: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Return messages whose topic matches none of the feeds."""
    return messages.filter(~col("topic").isin([feed.topic for feed in feeds]))


def explode_items(pages: DataFrame, path: str) -> DataFrame:
    """Explode the array at `path` in `page` into one row per `item`, with a zero-based `item_pos`.

    A page without items yields one row with both columns null.
    """
    items = posexplode_outer(json_array("page", path)).alias("item_pos", "item")
    return pages.select("*", items).drop("page")


def flatten_feed(messages: DataFrame, feed: Feed) -> DataFrame:
    """Flatten a feed's distinct messages into items, retaining empty and malformed records.

    Returns one row per item, and one with a null `item_pos` per message without items. `problem`
    is null for a well-formed item, otherwise `malformed`, `no_items` or the status of an undecodable
    message. `record` holds the text that could not be parsed.
    """
    pages = parse_pages(route_messages(messages, feed)).select(
        *MESSAGE_KEY,
        expr("msg_time AS fetch_date"),
        expr(f"IF(status = '{OK}', '{NO_ITEMS}', status) AS _why_empty"),
        expr(f"IF(status = '{OK}', NULL, make_valid_utf8(string(msg_value))) AS _text"),
        json_field("page", COIN_FIELD.path).alias("_raw_crypto_id"),
        "page",
    )
    items = explode_items(pages, feed.items).withColumns(
        {
            f"_raw_{name}": json_field("item", field.path)
            for name, field in feed.fields.items()
        }
    )
    fields = {"crypto_id": COIN_FIELD, **feed.fields}
    items = items.withColumns(
        {name: field.read(expr(f"_raw_{name}")) for name, field in fields.items()}
    )

    malformed_conditions = [
        *(
            field.is_broken(col(f"_raw_{name}"), col(name))
            for name, field in fields.items()
        ),
        ~is_json_object("item"),
        *(
            ~is_json_object("item", path) & isnotnull(json_field("item", path))
            for path in feed.containers
        ),
    ]
    items = items.withColumn(
        "_malformed", isnotnull("item_pos") & reduce(or_, malformed_conditions)
    )
    return items.selectExpr(
        *MESSAGE_KEY,
        "item_pos",
        "crypto_id",
        "fetch_date",
        *feed.fields,
        f"CASE WHEN item_pos IS NULL THEN _why_empty WHEN _malformed THEN '{MALFORMED}' END problem",
        "IF(_malformed, to_json(item), _text) AS record",
    )


def union_feeds(messages: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Apply `flatten_feed` to several feeds of the same channel and union the results."""
    return union_all(*(flatten_feed(messages, feed) for feed in feeds))


def normalize_feed(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the well-formed items from the feed's distinct messages, mapped to its channel's columns.

    Table constraints are not checked here.
    """
    items = flatten_feed(messages, feed)
    row = struct(*items.drop("problem", "record").columns)
    # Avoid a filter: predicate pushdown would move it below the projections and parse every field twice.
    return items.select(inline(when(isnull("problem"), array(row))))
