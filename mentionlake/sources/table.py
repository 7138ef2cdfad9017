"""A Parquet table that supports safe appends and replacements on any file system.

Each write goes to its own directory, called a load, which is moved into place once Spark has
written the `_SUCCESS` marker. The table consists of the latest `full` load and all subsequent
`add` loads:

    news_mentions/load=00000001-full-import/fetch_day=2024-01-30/part-....parquet
    news_mentions/load=00000002-add-evening/fetch_day=2024-01-31/part-....parquet

Data files are immutable, so interrupted writes are invisible, a table can be rewritten from itself,
and a DataFrame always reads the snapshot it was created from. Concurrent writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import StructType

from mentionlake.functions.times import day_of
from mentionlake.sources.files import Files

_SCHEMA_FILE = "_schema.json"
_LOAD_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_LOAD_DIR_PATTERN = re.compile(rf"load=(\d+)-(full|add)-({_LOAD_NAME_PATTERN.pattern})")
_COMPACTED_LOAD_PATTERN = re.compile(r"compacted\.(\d+)\.\w+")
_NEXT_ID_PREFIX = "_next-id."


class Load(NamedTuple):
    number: int
    kind: str
    name: str
    path: str


class StaleCheckpointError(RuntimeError):
    """The table was rewritten after a subscriber's checkpoint was created."""


def new_load_name() -> str:
    return uuid.uuid4().hex


class Table:
    """A table stored at `path`, partitioned by the date of `fetch_date` if `by_day` is set.

    Writes with a `load_name` are idempotent: they are skipped if a load with that name has
    already been committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        by_day: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.by_day = by_day
        self._files = Files(spark, self.path)
        self._completed: set[Load] = set()
        self._own_loads: list[Load] = []

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table using its stored schema and partitioning."""
        metadata = json.loads(Files(spark, path).read_text(f"{path}/{_SCHEMA_FILE}"))
        return cls(
            spark, path, StructType.fromJson(metadata["schema"]), metadata["by_day"]
        )

    @staticmethod
    def exists_at(spark: SparkSession, path: str) -> bool:
        return Files(spark, path).exists(f"{path}/{_SCHEMA_FILE}")

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists_at(self.spark, self.path):
            metadata = {"schema": self.schema.jsonValue(), "by_day": self.by_day}
            self._files.write_text(f"{self.path}/{_SCHEMA_FILE}", json.dumps(metadata))
        return self

    def has_load(self, load_name: str) -> bool:
        return any(
            self._is_complete(load)
            for load in self._all_loads()
            if load.name == load_name
        )

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every committed write."""
        return max((load.number for load in self.loads()), default=0)

    def edition(self) -> int:
        """Return a generation number that changes on replace, but not on append or compaction."""
        for load in self.loads()[:1]:
            if load.kind == "full":
                compacted_match = _COMPACTED_LOAD_PATTERN.fullmatch(load.name)
                return int(compacted_match[1]) if compacted_match else load.number
        return 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes are not visible in the result."""
        return self.scan(self.loads())

    def read_load(self, *names: str) -> DataFrame:
        """Read the rows written by the named loads."""
        return self.scan(
            [
                load
                for load in self._all_loads()
                if load.name in names and self._is_complete(load)
            ]
        )

    def subscribe(self, checkpoint: str) -> DataFrame:
        """Stream the current rows, followed by every subsequently committed append.

        The starting load is recorded in `checkpoint` so that compaction does not redeliver rows. Any other
        rewrite needs a new checkpoint. Requires atomic directory renames, as on HDFS.
        """
        marker_dir = f"{checkpoint}/subscriptions/{self.name}"
        checkpoint_fs = Files(self.spark, marker_dir)
        if not checkpoint_fs.children(marker_dir):
            min_load_number = min((load.number for load in self.loads()), default=0)
            checkpoint_fs.write_text(
                f"{marker_dir}/{min_load_number:08d}.{self.edition()}", ""
            )
        start_load, _, edition = checkpoint_fs.children(marker_dir)[0].partition(".")
        if edition != str(self.edition()):
            raise StaleCheckpointError(
                f"{self.name} has been rewritten since {checkpoint} was begun"
            )
        incomplete_loads = [
            f"{load.number:08d}"
            for load in self._all_loads()
            if not self._is_complete(load)
        ]
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        stream_df = reader.parquet(
            f"{self.path}/load={{{start_load}-full,????????-add}}-*"
        )
        load_number = regexp_extract("_metadata.file_path", r".*/load=(\d+)-", 1)
        return stream_df.filter(
            (load_number >= start_load) & ~load_number.isin(incomplete_loads)
        )

    def next_id(self) -> int:
        """Return the next value of the auto-increment `id` column.

        The value is cached in a marker file in the latest load, so later calls scan only newer loads.
        """
        loads = self.loads()
        unscanned_loads = []
        markers = []
        for load in reversed(loads):
            if markers := [
                name
                for name in self._files.children(load.path)
                if name.startswith(_NEXT_ID_PREFIX)
            ]:
                break
            unscanned_loads.append(load)
        next_id = int(markers[0].removeprefix(_NEXT_ID_PREFIX)) if markers else 1
        if unscanned_loads:
            next_id = max(
                next_id,
                (self.scan(unscanned_loads).agg(F.max("id")).first()[0] or 0) + 1,
            )
            self._files.write_text(f"{loads[-1].path}/{_NEXT_ID_PREFIX}{next_id}", "")
        return next_id

    def append(self, df: DataFrame, load_name: str | None = None) -> None:
        """Append `df`, filling any missing columns with null."""
        self._write(df, "add", load_name)

    def replace(
        self,
        df: DataFrame,
        load_name: str | None = None,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the table's contents with `df`, which may be derived from this table.

        `validate` receives the staged rows before the commit and can raise to abort the write.
        """
        self._write(df, "full", load_name, validate)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], load_name: str | None = None
    ) -> None:
        """Insert `df`, replacing existing rows that match on non-null `keys`."""
        unmatched_df = self.read().join(df.select(*keys), list(keys), "left_anti")
        self.replace(unmatched_df.unionByName(df, allowMissingColumns=True), load_name)

    def truncate(self) -> None:
        self.replace(self.scan([]))

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact multiple loads into one with well-sized files. `transform` may aggregate their rows."""
        if len(self.loads()) > 1:
            df = transform(self.read()) if transform else self.read()
            rebalanced_df = df.hint(
                "rebalance", *(["fetch_day"] if self.by_day else [])
            )
            self.replace(rebalanced_df, f"compacted.{self.edition()}.{new_load_name()}")

    def superseded(self) -> list[str]:
        """Return the directories of superseded loads, for a retention job to delete.

        Idempotent writes rely on these directory names to skip repeated loads, so retain recent ones.
        """
        active_loads = self.loads()
        version = max((load.number for load in active_loads), default=0)
        return [
            load.path
            for load in self._all_loads()
            if load.number < version and load not in active_loads
        ]

    def drop_own_superseded(self, keep: int) -> None:
        """Delete the full loads written by this instance, except the latest `keep` (at least one)."""
        full_loads = [load for load in self._own_loads if load.kind == "full"]
        for load in full_loads[: -max(keep, 1)]:
            self._files.remove_own(load.path)
            self._own_loads.remove(load)
            self._completed.discard(load)

    def _all_loads(self) -> list[Load]:
        entries = self._files.children(self.path)
        if _SCHEMA_FILE not in entries:
            raise FileNotFoundError(f"no table has been created at {self.path}")
        matches = filter(None, map(_LOAD_DIR_PATTERN.fullmatch, entries))
        return sorted(
            Load(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches
        )

    def _is_complete(self, load: Load) -> bool:
        if load not in self._completed and self._files.exists(f"{load.path}/_SUCCESS"):
            self._completed.add(load)
        return load in self._completed

    def loads(self) -> list[Load]:
        """Return the loads in the current snapshot, oldest first."""
        active_loads = []
        for load in filter(self._is_complete, reversed(self._all_loads())):
            active_loads.append(load)
            if load.kind == "full":
                break
        return active_loads[::-1]

    def scan(self, loads: Sequence[Load]) -> DataFrame:
        """Read the given loads."""
        read_schema = StructType(list(self.schema.fields))
        if self.by_day:
            read_schema = read_schema.add("fetch_day", "date")
        if not loads:
            null_row_df = self.spark.range(1).select(
                lit(None).cast(read_schema).alias("row")
            )
            return null_row_df.select("row.*").limit(0)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*(load.path for load in loads)).drop("load")

    def _write(
        self,
        df: DataFrame,
        kind: str,
        load_name: str | None,
        validate: Callable | None = None,
    ) -> None:
        load_name = load_name or new_load_name()
        if not _LOAD_NAME_PATTERN.fullmatch(load_name):
            raise ValueError(
                f"load name {load_name!r} may hold only letters, digits and _.-"
            )
        if self.has_load(load_name):
            return
        load_number = max((load.number for load in self._all_loads()), default=0) + 1
        load = Load(
            load_number,
            kind,
            load_name,
            f"{self.path}/load={load_number:08d}-{kind}-{load_name}",
        )
        input_columns = set(df.columns)
        df = df.selectExpr(
            *(
                f"CAST({column.name if column.name in input_columns else 'NULL'}"
                f" AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self.schema
            )
        )
        if self.by_day:
            df = df.withColumn("fetch_day", day_of("fetch_date"))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        with self._files.new_folder(load.path) as staging_path:
            writer.parquet(
                staging_path, partitionBy="fetch_day" if self.by_day else None
            )
            if validate:
                validate(self.spark.read.schema(df.schema).parquet(staging_path))
        self._own_loads.append(load)
