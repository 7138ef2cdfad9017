"""Readers for the two JSON configuration files: tracked coins and search sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, try_parse_json

from mentionlake.functions.json_values import json_field
from mentionlake.sources.files import Files

COIN_ENTRY_SCHEMA = "struct<id:bigint, name:string, symbol:string>"
SOURCE_ENTRY_SCHEMA = "struct<name:string, url:string>"


class ConfigError(ValueError):
    """Raised when a configuration file is missing or does not contain the expected array."""


def _read_entries(
    spark: SparkSession, path: str, array_key: str, entry_schema: str
) -> DataFrame:
    if not Files(spark, path).exists(path):
        raise ConfigError(f"configuration file {path} does not exist")
    document = try_parse_json("value")
    entries = spark.read.text(path, wholetext=True).select(
        json_field(document, array_key, f"array<{entry_schema}>").alias("entries")
    )
    if entries.filter("entries IS NOT NULL").isEmpty():
        expected = f"object with an array '{array_key}'" if array_key else "array"
        raise ConfigError(f"configuration file {path} is not a JSON {expected}")
    exploded = entries.select(posexplode("entries").alias("entry_no", "entry"))
    return exploded.select("entry_no", "entry.*")


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read coins from `{"cryptocurrencies": [...]}` as `entry_no`, `crypto_id`, `name`, `symbol`."""
    entries = _read_entries(spark, path, "cryptocurrencies", COIN_ENTRY_SCHEMA)
    return entries.withColumnRenamed("id", "crypto_id")


def read_sources(spark: SparkSession, path: str) -> DataFrame:
    """Read sources from a top-level array as `entry_no`, `name`, `url`. Each name is also a topic."""
    return _read_entries(spark, path, "", SOURCE_ENTRY_SCHEMA)


def read_topics(spark: SparkSession, path: str) -> list[str]:
    """Return the configured source names, which are the topics to subscribe to."""
    sources = read_sources(spark, path).select("name").dropna().collect()
    if not sources:
        raise ConfigError(f"configuration file {path} names no source")
    return sorted({source.name for source in sources})
