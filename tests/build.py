"""Builders for small test inputs. All data is synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mentionlake import schemas

NOON = datetime(2024, 1, 31, 12)


def ago(**duration) -> datetime:
    return NOON - timedelta(**duration)


def tone(value: float | None) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.4f}")


def make_df(spark: SparkSession, ddl: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def catalog(spark: SparkSession, *coins: tuple) -> DataFrame:
    """Create a catalog from `(crypto_id, symbol, name)` tuples, with two coins by default."""
    return make_df(
        spark, schemas.CATALOG.ddl, coins or [(1, "ALP", "Alpha"), (2, "BET", "Beta")]
    )


def _mentions(
    spark: SparkSession, table: schemas.TableSchema, rows: Iterable[dict]
) -> DataFrame:
    rows_with_defaults = (
        {
            "id": n,
            "crypto_id": 1,
            "fetch_date": NOON,
            "article_id": "a",
            "post_id": "p",
            **row,
        }
        for n, row in enumerate(rows, 1)
    )
    return make_df(spark, table.ddl, rows_with_defaults)


def news(spark: SparkSession, *rows: dict) -> DataFrame:
    return _mentions(spark, schemas.NEWS_MENTIONS, rows)


def social(spark: SparkSession, *rows: dict) -> DataFrame:
    return _mentions(spark, schemas.SOCIAL_MENTIONS, rows)


LEXICON = [
    ("good", "word", 1.9),
    ("bad", "word", -2.5),
    ("naïve", "word", -1.1),
    ("kind", "word", 2.4),
    ("bomb", "word", -2.2),
    ("death", "word", -2.9),
    ("kiss", "word", 1.8),
    ("flat", "word", 0.0),
    (":)", "word", 2.0),
    ("very", "booster", 0.0),
    ("mildly", "dampener", 0.0),
    ("not", "negation", 0.0),
    ("isn't", "negation", 0.0),
]


def lexicon(spark: SparkSession) -> DataFrame:
    return make_df(spark, schemas.LEXICON.ddl, LEXICON)


def article(url: str | None, **fields) -> dict:
    return {
        "_id": f"id-{url}",
        "web_url": url,
        "headline": {"main": "good news"},
        **fields,
    }


def article_page(*articles, coin=1) -> dict:
    """Build a result page for the NYTimes topic. A string is expanded to a default article with that URL."""
    docs = [article(item) if isinstance(item, str) else item for item in articles]
    return {"currency": coin, "response": {"docs": docs}}


def post(permalink: str = "/p", without: Iterable[str] = (), **fields) -> dict:
    defaults = {
        "id": "p",
        "permalink": permalink,
        "title": "bad",
        "selftext": "",
        "created_utc": 86400,
    }
    return {
        "data": {
            key: value
            for key, value in (defaults | fields).items()
            if key not in without
        }
    }


def post_page(*posts, coin=1) -> dict:
    return {"currency": coin, "data": {"children": list(posts)}}


def message(
    offset: int, value, topic: str = "NYTimes", time: datetime | None = None
) -> tuple:
    """Build a message row, timestamped `offset` seconds after noon by default. A dict is serialized as JSON."""
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return topic, 0, offset, time or NOON + timedelta(seconds=offset), None, payload


def messages(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, schemas.MESSAGES.ddl, rows)
