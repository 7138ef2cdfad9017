"""Table schemas, constraints and defaults. All timestamps are timezone-naive and represent UTC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

NEWS = "news"
SOCIAL = "social"
CHANNELS = (NEWS, SOCIAL)

# Placeholder author for posts from deleted accounts.
DELETED_AUTHOR = "[deleted]"

# Sentinel for columns that default to the insert timestamp.
LOAD_TIME = object()


@dataclass(frozen=True)
class TableSchema:
    """A table's columns, constraints and default values."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ddl(self.columns)


def ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


CATALOG = TableSchema(
    "cryptocurrencies",
    {
        "crypto_id": "bigint",
        "symbol": "string",
        "name": "string",
        "created_at": "timestamp_ntz",
        "is_active": "boolean",
    },
    required=("crypto_id", "name"),
    max_lengths={"symbol": 10, "name": 50},
    defaults={"created_at": LOAD_TIME, "is_active": True},
)

NEWS_MENTIONS = TableSchema(
    "news_mentions",
    {
        "id": "bigint",
        "crypto_id": "bigint",
        "fetch_date": "timestamp_ntz",
        "article_id": "string",
        "url": "string",
        "headline": "string",
        "content": "string",
        "sentiment_score": "decimal(5,4)",
        "author": "string",
        "read_count": "int",
        "published_date": "timestamp_ntz",
        "created_at": "timestamp_ntz",
    },
    required=("fetch_date", "article_id"),
    max_lengths={"article_id": 500, "url": 255, "author": 500},
    defaults={"created_at": LOAD_TIME},
)

SOCIAL_MENTIONS = TableSchema(
    "social_mentions",
    {
        "id": "bigint",
        "crypto_id": "bigint",
        "fetch_date": "timestamp_ntz",
        "post_id": "string",
        "subreddit": "string",
        "url": "string",
        "title": "string",
        "content": "string",
        "score": "int",
        "comment_count": "int",
        "sentiment_score": "decimal(5,4)",
        "is_post": "boolean",
        "author": "string",
        "created_at": "timestamp_ntz",
    },
    required=("fetch_date", "post_id"),
    max_lengths={"post_id": 100, "subreddit": 50, "url": 255, "author": 100},
    defaults={"score": 0, "comment_count": 0, "is_post": True, "created_at": LOAD_TIME},
)

MENTIONS = {NEWS: NEWS_MENTIONS, SOCIAL: SOCIAL_MENTIONS}

# Lineage columns stored with each mention: its source message or staged page, and item position.
LINEAGE = {
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "page_id": "bigint",
    "item_pos": "int",
}

METRICS = TableSchema(
    "fresh_metrics",
    {
        "id": "bigint",
        "crypto_id": "bigint",
        "calculation_time": "timestamp_ntz",
        "time_window": "interval day to second",
        "news_count": "bigint",
        "social_count": "bigint",
        "avg_news_sentiment": "double",
        "avg_social_sentiment": "double",
        "total_comments": "bigint",
        "total_score": "bigint",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
    },
)

REJECTS = TableSchema(
    "rejects",
    {
        "channel": "string",
        "fetch_date": "timestamp_ntz",
        **LINEAGE,
        "reason": "string",
        "url": "string",
        "record": "string",
    },
)

# First and last message times seen by streaming ingestion in each roughly hourly time bucket.
STREAM_ACTIVITY = TableSchema(
    "stream_activity",
    {"slot": "bigint", "first_time": "timestamp_ntz", "last_time": "timestamp_ntz"},
)

MESSAGES = TableSchema(
    "topic_messages",
    {
        "topic": "string",
        "msg_partition": "int",
        "msg_offset": "bigint",
        "msg_time": "timestamp_ntz",
        "msg_key": "binary",
        "msg_value": "binary",
    },
)
MESSAGE_KEY = ("topic", "msg_partition", "msg_offset")
# Sort key that defines message arrival order. A flattened item's fetch_date is its message time.
MESSAGE_ORDER = ("fetch_date", *MESSAGE_KEY)

RESPONSES = TableSchema(
    "api_responses",
    {
        "response_id": "bigint",
        "source_name": "string",
        "crypto_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "binary",
    },
)

NEWS_STAGING = TableSchema(
    "news_staging",
    {
        "page_id": "bigint",
        "item_pos": "int",
        "crypto_id": "bigint",
        "fetch_date": "timestamp_ntz",
        "article_id": "string",
        "url": "string",
        "headline": "string",
        "content": "string",
        "sentiment_score": "decimal(5,4)",
        "author": "string",
        "published_date": "string",
    },
)

SOCIAL_STAGING = TableSchema(
    "social_staging",
    {
        "page_id": "bigint",
        "item_pos": "int",
        **{
            name: data_type
            for name, data_type in SOCIAL_MENTIONS.columns.items()
            if name != "id"
        },
        "score": "bigint",
        "comment_count": "bigint",
    },
)
STAGED_KEY = ("page_id", "item_pos")

LEXICON = TableSchema(
    "sentiment_lexicon", {"token": "string", "kind": "string", "valence": "double"}
)

FULL_LEXICON = TableSchema("full_lexicon", LEXICON.columns)
INFORMAL_POSTS = TableSchema("informal_posts", {"id": "bigint", "text": "string"})

CONFIG_FILES = TableSchema(
    "config_files", {"file_name": "string", "file_text": "string"}
)
