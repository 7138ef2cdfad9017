"""Token sequences as length-delimited binary records, with a separate index for shuffled reads.

A record set is a directory of `shard-NNNNNN.records` files and a Parquet table `index`. Records use
TFRecord framing, and all numbers are little-endian:

    uint64 length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of the payload
    payload:  int64 key | bool has_key | uint8 bytes per id (2 or 4) | token ids

A record set is complete once Spark has committed its index. Each task writes its shard to a unique temporary
file and renames it on completion; a retried task writes the same bytes. Tasks access the directory through
`pyarrow.fs`, so it can be on a shared mount, HDFS, S3 or GCS.
"""

import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64, zeroifnull

from mentionlake.llm.arrays import (
    bounded_slices,
    flatten,
    lengths_to_offsets,
    bounded_ranges,
)
from mentionlake.llm.checksums import masked_crc32c
from mentionlake.llm.columns import sanitize_text
from mentionlake.llm.tokens import ID_TYPE, TOKENIZER_SLICE_BYTES
from mentionlake.sources.files import Files

_PAYLOAD_HEADER_FORMAT = "<q?B"
_HEADER_BYTES, _FOOTER_BYTES = 12, 4
_READ_BYTES = 2 << 20
_INDEX_SCHEMA = "key bigint, shard int, offset bigint, size bigint, n_tokens bigint, start_in_shard bigint"


class CorruptRecord(ValueError):
    """Raised when a record is truncated or fails length or checksum validation."""


def _shard_path(directory: str, shard: int) -> str:
    return f"{directory}/shard-{shard:06d}.records"


def _serialize(key: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return (
        struct.pack(_PAYLOAD_HEADER_FORMAT, key or 0, key is not None, width)
        + ids.astype(f"<u{width}").tobytes()
    )


def _deserialize(payload: bytes) -> tuple[int | None, bytes]:
    key, has_key, width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return key if has_key else None, ids.astype(ID_TYPE).tobytes()


def frame_records(payloads: list[bytes]) -> list[bytes]:
    """Frame each payload as a record with a length prefix and checksums."""
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    parts = zip(lengths, masked_crc32c(lengths), payloads, masked_crc32c(payloads))
    return [
        b"".join(
            [
                length,
                struct.pack("<I", length_crc),
                payload,
                struct.pack("<I", payload_crc),
            ]
        )
        for length, length_crc, payload, payload_crc in parts
    ]


def _write_shard(
    location: str, encode: Callable | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition of `key, content` as one shard, and yield its index entries."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, directory = FileSystem.from_uri(location)
    shard = TaskContext.get().partitionId()
    temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
    tokens_written = 0
    with fs.open_output_stream(temp_path, compression=None) as stream:
        for batch in chain([first_batch], batches):
            for rows in bounded_slices(batch["content"], TOKENIZER_SLICE_BYTES):
                keys, content = batch["key"][rows], batch["content"][rows]
                ids, token_offsets = flatten(
                    encode(content) if encode else content, ID_TYPE
                )
                records = frame_records(
                    list(
                        map(
                            _serialize,
                            keys.to_pylist(),
                            np.split(ids, token_offsets[1:-1]),
                        )
                    )
                )
                byte_offsets = stream.tell() + lengths_to_offsets(
                    list(map(len, records))
                )
                stream.write(b"".join(records))
                yield pa.record_batch(
                    {
                        "key": keys,
                        "shard": np.full(len(keys), shard, np.int32),
                        "offset": byte_offsets[:-1],
                        "size": np.diff(byte_offsets),
                        "n_tokens": np.diff(token_offsets),
                        "start_in_shard": tokens_written + token_offsets[:-1],
                    }
                )
                tokens_written += len(ids)
    fs.move(temp_path, _shard_path(directory, shard))


def _read_payloads(
    fs: FileSystem, directory: str, entries: pa.RecordBatch
) -> list[bytes]:
    """Read and verify the payloads for the given index entries, coalescing contiguous records into one read."""
    shards, offsets, sizes = (
        entries[name].to_numpy() for name in ("shard", "offset", "size")
    )
    ends = offsets + sizes
    records = [b""] * len(entries)
    order = np.lexsort((offsets, shards))
    for rows in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
        with fs.open_input_file(_shard_path(directory, shards[rows[0]])) as file:
            for run in np.split(
                rows, np.flatnonzero(offsets[rows[1:]] != ends[rows[:-1]]) + 1
            ):
                base_offset = offsets[run[0]]
                data = file.read_at(ends[run[-1]] - base_offset, base_offset)
                for row in run:
                    records[row] = data[
                        offsets[row] - base_offset : ends[row] - base_offset
                    ]
    payloads = [record[_HEADER_BYTES:-_FOOTER_BYTES] for record in records]
    for row, expected in enumerate(frame_records(payloads)):
        if records[row] != expected:
            raise CorruptRecord(
                f"corrupt record at byte {offsets[row]} of {_shard_path(directory, shards[row])}"
            )
    return payloads


def _read_entries(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(location)
    for batch in batches:
        for rows in bounded_ranges(
            lengths_to_offsets(batch["size"].to_numpy()), _READ_BYTES
        ):
            keys, ids = zip(
                *map(_deserialize, _read_payloads(fs, directory, batch[rows]))
            )
            columns = [
                pa.array(keys, pa.int64()),
                batch["start"][rows],
                pa.array(ids, pa.binary()),
            ]
            yield pa.record_batch(columns, ["key", "start", "ids"])


class RecordSet:
    """Reader and writer for a directory of record shards and their index."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._files = Files(spark, self.path)
        self._location = self._files.uri(self.path)

    def write(
        self,
        df: DataFrame,
        key: str = "doc_id",
        content: str = "ids",
        encode: Callable[[pa.Array], pa.Array] | None = None,
        shards: int | None = None,
    ) -> "RecordSet":
        """Write one record per row to a new directory, in ascending order of the integer `key` column.

        The `content` column holds token ids, or text if a `token_encoder` is passed as `encode`. Encoding runs
        in the write tasks, so the ids never pass through Spark and are computed only once. By default there is
        one shard per shuffle partition. Null keys sort first, rows with duplicate keys are all written in a
        deterministic order based on their content, and null ids produce a record with no tokens.
        """
        if self._files.children(self.path):
            raise FileExistsError(f"{self.path} is not empty")
        self._files.make_folder(self.path)
        content_col = sanitize_text(content) if encode else col(content)
        keyed_df = df.select(
            col(key).cast("bigint").alias("key"), content_col.alias("content")
        )
        order = [col("key"), xxhash64("content")]
        sorted_df = keyed_df.repartitionByRange(
            *([shards] if shards else []), *order
        ).sortWithinPartitions(*order)
        entries = sorted_df.mapInArrow(
            partial(_write_shard, self._location, encode), _INDEX_SCHEMA
        )
        entries.write.parquet(f"{self.path}/index")
        return self

    def index(self) -> DataFrame:
        """Return each record's `key, shard, offset, size, n_tokens` and `start`, its global token offset."""
        if not self._files.exists(f"{self.path}/index/_SUCCESS"):
            raise FileNotFoundError(f"{self.path} holds no complete set of records")
        entries = self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")
        # The unpartitioned window is safe because its input has only one row per shard.
        preceding_shards = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        shards = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
        shards = shards.select(
            "shard",
            zeroifnull(F.sum("total").over(preceding_shards)).alias("shard_start"),
        )
        return entries.join(broadcast(shards), "shard").selectExpr(
            "key",
            "shard",
            "offset",
            "size",
            "n_tokens",
            "shard_start + start_in_shard AS start",
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read `key, start, ids` for all records, or for the given `index` entries in their input order.

        Both checksums are verified, and a corrupt record fails the job with `CorruptRecord`.
        """
        entries = self.index() if entries is None else entries
        return entries.select("shard", "offset", "size", "start").mapInArrow(
            partial(_read_entries, self._location),
            "key bigint, start bigint, ids binary",
        )

    def read_shuffled(self, seed: int) -> DataFrame:
        """Read all records in a random order determined by `seed`. Only the index is shuffled, not the ids."""
        return self.read(self.index().orderBy(xxhash64(lit(seed), "shard", "offset")))
