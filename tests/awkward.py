"""Generate synthetic edge-case copies of the sample tables for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Per table: the non-nullable columns, and the columns to skew by giving a third of the rows one value.
_TABLES = {
    "cryptocurrencies": ("crypto_id name", "symbol"),
    "config_files": ("file_name file_text", ""),
    "sentiment_lexicon": ("token kind valence", ""),
    "api_responses": (
        "response_id source_name crypto_id fetched_at",
        "crypto_id fetched_at body",
    ),
    "topic_messages": ("topic msg_partition msg_offset msg_time", "msg_time msg_value"),
    "news_staging": ("page_id item_pos", "url crypto_id"),
    "social_staging": ("page_id item_pos", "url crypto_id"),
    "news_mentions": (
        "id fetch_date article_id",
        "crypto_id url headline fetch_date published_date",
    ),
    "social_mentions": (
        "id fetch_date post_id",
        "crypto_id url title author subreddit score fetch_date created_at",
    ),
}
_DELIVERY_KEYS = {
    "topic_messages": ("topic", "msg_partition", "msg_offset"),
    "news_staging": ("page_id", "item_pos"),
    "social_staging": ("page_id", "item_pos"),
}


def write_edge_case_copy(source: Path, target: Path) -> Path:
    """Copy the sample tables, injecting nulls, skewed keys, tied timestamps and duplicate deliveries."""
    rng = random.Random(7)
    urls = []
    for name, (non_null_columns, skewed_columns) in _TABLES.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        if key_columns := _DELIVERY_KEYS.get(name):
            rows = list(
                {tuple(row[key] for key in key_columns): row for row in rows}.values()
            )
        for column in skewed_columns.split():
            hot_value = rng.choice(
                [row[column] for row in rows if row[column] is not None]
            )
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_value
        if name.endswith("_mentions"):
            urls += [row["url"] for row in rows if row["url"]]
        if name == "social_mentions":
            for row in rng.sample(rows, len(rows) // 2):
                row["content"] = " ".join([row["content"] or "", *rng.sample(urls, 2)])
        for row in rows:
            for column in row:
                if column not in non_null_columns.split() and rng.random() < 0.06:
                    row[column] = None
        if key_columns:
            rows += rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return target


def write_empty_copy(source: Path, target: Path) -> Path:
    """Copy the catalog, configuration and lexicon, leaving other tables empty as before the first crawl."""
    for name in _TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        is_reference_table = name in (
            "cryptocurrencies",
            "config_files",
            "sentiment_lexicon",
        )
        pq.write_table(
            table if is_reference_table else table.slice(0, 0),
            target / f"{name}.parquet",
        )
    return target
