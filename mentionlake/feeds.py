"""Declarative feed definitions: the JSON paths of the items and fields in each source's responses.

To add a source, define a `Feed` and pass it to the ingest job along with `BUILT_IN_FEEDS`.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import is_variant_null, lit, when

from mentionlake.functions.json_values import json_integer, json_number, json_text
from mentionlake.functions.text import concat_strict
from mentionlake.functions.times import from_epoch, parse_published
from mentionlake.schemas import MENTIONS, NEWS, SOCIAL

Reader = Callable[[Column], Column]


def iso_time(value: Column) -> Column:
    return parse_published(json_text(value))


def epoch_seconds(value: Column) -> Column:
    return from_epoch(json_number(value))


def epoch_millis(value: Column) -> Column:
    return from_epoch(json_integer(value).cast("decimal(19,0)") / 1000)


def text_after(prefix: str) -> Reader:
    return lambda value: concat_strict(lit(prefix), json_text(value))


@dataclass(frozen=True)
class Field:
    """A field extracted from an item by its dotted `path`.

    `read` parses the JSON value and returns null if it is invalid. An item is malformed if parsing
    fails, or if an intermediate path segment exists but is not an object.
    """

    path: str
    read: Reader = json_text
    may_be_absent: bool = True
    may_be_null: bool = True

    def is_broken(self, raw: Column, value: Column) -> Column:
        """Return whether the field is invalid, given its `raw` JSON and the `value` parsed by `read`."""
        is_invalid = when(is_variant_null(raw), not self.may_be_null).otherwise(
            value.isNull()
        )
        return when(raw.isNull(), not self.may_be_absent).otherwise(is_invalid)


def required(path: str, reader: Reader = json_text) -> Field:
    return Field(path, reader, may_be_absent=False, may_be_null=False)


@dataclass(frozen=True)
class Feed:
    """A topic whose messages contain an array of mentions for `channel` at the JSON path `items`."""

    topic: str
    channel: str
    items: str
    fields: Mapping[str, Field]

    def __post_init__(self):
        if self.channel not in MENTIONS:
            raise ValueError(f"feed {self.topic}: unknown channel {self.channel!r}")
        unknown_columns = sorted(set(self.fields) - set(MENTIONS[self.channel].columns))
        if unknown_columns:
            raise ValueError(
                f"feed {self.topic}: no {self.channel} column named {unknown_columns}"
            )

    @property
    def containers(self) -> list[str]:
        """Paths of all parent objects of an item's nested fields."""
        paths = [field.path.split(".") for field in self.fields.values()]
        return sorted(
            {".".join(path[:depth]) for path in paths for depth in range(1, len(path))}
        )


NYT = Feed(
    "NYTimes",
    NEWS,
    "response.docs",
    {
        "article_id": Field("_id"),
        "url": Field("web_url"),
        "headline": Field("headline.main", may_be_null=False),
        "content": Field("lead_paragraph"),
        "author": Field("byline.original"),
        "published_date": Field("pub_date", iso_time),
    },
)

GUARDIAN = Feed(
    "TheGuardian",
    NEWS,
    "response.results",
    {
        "article_id": Field("id"),
        "url": Field("webUrl"),
        "headline": Field("webTitle", may_be_null=False),
        "content": Field("fields.bodyText"),
        "author": Field("fields.byline"),
        "published_date": Field("webPublicationDate", iso_time),
    },
)

WIRE_DESK = Feed(
    "WireDesk",
    NEWS,
    "feed.entries",
    {
        "article_id": Field("guid"),
        "url": Field("link"),
        "headline": Field("title"),
        "content": Field("summary"),
        "author": Field("creator.name"),
        "published_date": Field("issued_ms", epoch_millis),
    },
)

# Base URL used by the sample tables. Each deployment configures its own.
SAMPLE_SOCIAL_SITE = "https://social.example"


def social_feed(base_url: str) -> Feed:
    """Build the social listing feed, with permalinks relative to `base_url`."""
    return Feed(
        "Reddit",
        SOCIAL,
        "data.children",
        {
            "post_id": Field("data.id"),
            "subreddit": Field("data.subreddit_name_prefixed"),
            "url": required("data.permalink", text_after(base_url)),
            "title": required("data.title"),
            "content": required("data.selftext"),
            "score": Field("data.score", json_integer),
            "comment_count": Field("data.num_comments", json_integer),
            "author": Field("data.author"),
            "created_at": required("data.created_utc", epoch_seconds),
        },
    )


REDDIT = social_feed(SAMPLE_SOCIAL_SITE)

# Default feeds to ingest when the caller does not specify any.
BUILT_IN_FEEDS = (NYT, GUARDIAN, REDDIT)
DECLARED_FEEDS = (*BUILT_IN_FEEDS, WIRE_DESK)


def item_paths(feeds: Iterable[Feed]) -> dict[str, str]:
    return {feed.topic: feed.items for feed in feeds}
