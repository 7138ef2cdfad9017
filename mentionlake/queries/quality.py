"""Data-quality checks on the message log and the mention tables."""

from pyspark.sql import DataFrame, SparkSession

from mentionlake.plans import quality
from mentionlake.sources.landed import LandedTables


def payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the JSON types observed per feed and field, and when they were seen."""
    return quality.payload_drift(LandedTables(spark, data_dir).messages)


def table_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored mentions that violate each table constraint."""
    return quality.table_integrity(*LandedTables(spark, data_dir).state())


def url_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pages whose URLs differ only in case or tracking parameters."""
    tables = LandedTables(spark, data_dir)
    return quality.url_variants(tables.news, tables.social)


def search_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each coin's mentions whose text references that coin."""
    return quality.search_precision(*LandedTables(spark, data_dir).state())
