"""Default reporting period and scratch storage helpers for the queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from mentionlake.scratch import scratch_path
from mentionlake.sources.database import Database
from mentionlake.sources.table import Table

FIRST_DAY = date(2024, 1, 1)
AS_OF = datetime(2024, 1, 31, 12)


def scratch_database(
    spark: SparkSession,
    catalog: DataFrame | None = None,
    news: DataFrame | None = None,
    social: DataFrame | None = None,
) -> Database:
    """Create a scratch database populated with copies of the given tables."""
    return (
        Database(spark, scratch_path(spark, "database"))
        .create_tables()
        .restore(catalog, news, social)
    )


def create_scratch_table(
    spark: SparkSession, schema: str, by_day: bool = False
) -> Table:
    return Table(spark, scratch_path(spark, "result"), schema, by_day).create()
