"""The application database, stored as a directory of tables."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mentionlake import schemas
from mentionlake.schemas import NEWS, SOCIAL
from mentionlake.session import run_in_parallel
from mentionlake.sources.files import Files
from mentionlake.sources.table import Load, Table


class DatabaseSnapshot(NamedTuple):
    """A point-in-time snapshot of the catalog and both mention tables."""

    catalog: DataFrame
    news: DataFrame
    social: DataFrame


class Database:
    """The coin catalog, mention tables, metrics history and ingestion audit tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.catalog = self.table(schemas.CATALOG.name, schemas.CATALOG.ddl)
        self.mentions = {
            channel: self.table(
                schema.name,
                schemas.ddl({**schema.columns, **schemas.LINEAGE}),
                by_day=True,
            )
            for channel, schema in schemas.MENTIONS.items()
        }
        self.news = self.mentions[NEWS]
        self.social = self.mentions[SOCIAL]
        self.metrics = self.table(schemas.METRICS.name, schemas.METRICS.ddl)
        self.rejects = self.table(schemas.REJECTS.name, schemas.REJECTS.ddl)
        self.activity = self.table(
            schemas.STREAM_ACTIVITY.name, schemas.STREAM_ACTIVITY.ddl
        )
        self.tables = (
            self.catalog,
            self.news,
            self.social,
            self.metrics,
            self.rejects,
            self.activity,
        )

    def table(self, name: str, schema: str, by_day: bool = False) -> Table:
        return Table(self.spark, f"{self.path}/{name}", schema, by_day)

    def create_tables(self) -> "Database":
        """Create any missing tables, leaving existing ones unchanged."""
        for table in self.tables:
            table.create()
        return self

    def restore(
        self,
        catalog: DataFrame | None = None,
        news: DataFrame | None = None,
        social: DataFrame | None = None,
    ) -> "Database":
        """Overwrite tables with the given DataFrames, preserving ids and skipping validation."""
        replacements = (
            (self.catalog, catalog),
            (self.news, news),
            (self.social, social),
        )
        writes = [
            partial(table.replace, df) for table, df in replacements if df is not None
        ]
        run_in_parallel(self.spark, *writes)
        return self

    def current_loads(self) -> list[list[Load]]:
        """List the loads of the catalog and both mention tables, retrying if a write commits concurrently."""
        previous = None
        while (
            current := [
                table.loads() for table in (self.catalog, self.news, self.social)
            ]
        ) != previous:
            previous = current
        return current

    def state(self) -> DatabaseSnapshot:
        tables = (self.catalog, self.news, self.social)
        return DatabaseSnapshot(
            *(table.scan(loads) for table, loads in zip(tables, self.current_loads()))
        )

    def stored_tables(self) -> list[Table]:
        """Return every table in the database directory, including those created by optional jobs."""
        paths = (
            f"{self.path}/{name}"
            for name in Files(self.spark, self.path).children(self.path)
        )
        return [
            Table.open(self.spark, path)
            for path in paths
            if Table.exists_at(self.spark, path)
        ]

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for table in self.stored_tables():
            table.read().createOrReplaceTempView(table.name)
