"""Read Parquet tables landed by upstream systems, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mentionlake import schemas
from mentionlake.schemas import TableSchema
from mentionlake.scratch import scratch_path
from mentionlake.sources.config import ConfigError
from mentionlake.sources.database import Database, DatabaseSnapshot
from mentionlake.sources.files import Files
from mentionlake.sources.table import Table


def scan_table(spark: SparkSession, path: str, schema: TableSchema) -> DataFrame:
    return spark.read.schema(schema.ddl).parquet(path).select(*schema.columns)


def _table_property(schema: TableSchema) -> property:
    return property(lambda self: self.scan(schema), doc=f"The table `{schema.name}`.")


class LandedTables:
    """Reader for a `Database` or a directory with one `<table>.parquet` file or subdirectory per table."""

    catalog = _table_property(schemas.CATALOG)
    news = _table_property(schemas.NEWS_MENTIONS)
    social = _table_property(schemas.SOCIAL_MENTIONS)
    news_staging = _table_property(schemas.NEWS_STAGING)
    social_staging = _table_property(schemas.SOCIAL_STAGING)
    messages = _table_property(schemas.MESSAGES)
    responses = _table_property(schemas.RESPONSES)
    lexicon = _table_property(schemas.LEXICON)

    def __init__(self, spark: SparkSession, directory: str):
        self.spark = spark
        self.folder = str(directory).rstrip("/")
        self._files = Files(spark, self.folder)

    def scan(self, schema: TableSchema) -> DataFrame:
        path = f"{self.folder}/{schema.name}.parquet"
        if not self._files.exists(path):
            return self._from_database(schema)
        return scan_table(self.spark, path, schema)

    def state(self) -> DatabaseSnapshot:
        return DatabaseSnapshot(self.catalog, self.news, self.social)

    def coins_file(self) -> str:
        return self._config_file("currencies.json")

    def sources_file(self) -> str:
        return self._config_file("sources.json")

    def _from_database(self, schema: TableSchema) -> DataFrame:
        for table in Database(self.spark, self.folder).tables:
            if table.name == schema.name and Table.exists_at(self.spark, table.path):
                return table.read().drop(*schemas.LINEAGE)
        raise FileNotFoundError(f"{self.folder} holds no table {schema.name}")

    def _config_file(self, file_name: str) -> str:
        """Extract a file from the `config_files` table to scratch space and return its path."""
        config_row = (
            self.scan(schemas.CONFIG_FILES)
            .filter(col("file_name") == file_name)
            .first()
        )
        if config_row is None:
            raise ConfigError(f"{self.folder} holds no configuration file {file_name}")
        path = f"{scratch_path(self.spark, 'config')}/{file_name}"
        Files(self.spark, path).write_text(path, config_row.file_text)
        return path
