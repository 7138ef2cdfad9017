"""Harmonic bin packing of token sequences into fixed-capacity training sequences.

Lee and Lee, "A Simple On-Line Bin-Packing Algorithm" (JACM 1985). A piece of more than 1/(k+1) and at
most 1/k of the capacity is in size class k, and a bin of that class holds exactly k pieces. Pieces too small
for any class are packed next-fit. Each worker keeps one open bin per class and needs no other state,
so the corpus is packed in a single pass without a shuffle.

Standard harmonic packing wastes about a fifth of the space. To reduce padding, a document that would leave
too much of its slot empty is split so that its prefix exactly fills a slot of the next class.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    inline,
    lit,
    octet_length,
    rpad,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mentionlake.llm.arrays import bounded_slices
from mentionlake.llm.columns import sanitize_text
from mentionlake.llm.tokens import ID_TYPE

# The `size_class` assigned to bins packed with next-fit.
MIXED_SIZE_CLASS = 0

_SEQUENCES_SCHEMA = """
    sequence_id bigint, size_class int, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""
_ID_BYTES = ID_TYPE.itemsize


class Piece(NamedTuple):
    doc_id: int | None
    tokens: bytes
    start: int
    length: int

    def cut(self, offset: int) -> tuple["Piece", "Piece"]:
        offset = min(offset, self.length)
        return self._replace(length=offset), self._replace(
            start=self.start + offset, length=self.length - offset
        )


Bin = tuple[int, list[Piece]]


class HarmonicBins:
    """Track one worker's open bins. Methods yield `(size_class, pieces)` whenever a bin closes."""

    def __init__(self, capacity: int, classes: int, slack: float):
        self._capacity = capacity
        self._classes = classes
        self._slack = slack
        self._open: dict[int, list[Piece]] = defaultdict(list)
        self._room_in_mixed = capacity

    def add(self, remainder: Piece) -> Iterator[Bin]:
        while remainder.length:
            size_class = max(self._capacity // remainder.length, 1)
            if remainder.length * size_class < self._capacity * (1 - self._slack):
                size_class += 1
            if size_class > self._classes:
                yield from self._next_fit(remainder)
                return
            piece, remainder = remainder.cut(self._capacity // size_class)
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                yield size_class, self._open.pop(size_class)

    def _next_fit(self, remainder: Piece) -> Iterator[Bin]:
        while remainder.length:
            piece, remainder = remainder.cut(self._room_in_mixed)
            self._open[MIXED_SIZE_CLASS].append(piece)
            self._room_in_mixed -= piece.length
            if self._room_in_mixed <= self._capacity * self._slack:
                self._room_in_mixed = self._capacity
                yield MIXED_SIZE_CLASS, self._open.pop(MIXED_SIZE_CLASS)

    def close(self) -> Iterator[Bin]:
        """Repack and flush the open bins with next-fit, leaving at most one underfilled."""
        for size_class in range(1, self._classes + 1):
            for piece in self._open.pop(size_class, []):
                yield from self._next_fit(piece)
        if MIXED_SIZE_CLASS in self._open:
            yield MIXED_SIZE_CLASS, self._open.pop(MIXED_SIZE_CLASS)


def _build_sequence(sequence_id: int, size_class: int, pieces: list[Piece]) -> dict:
    ids, layout = bytearray(), []
    for doc_id, tokens, start, length in pieces:
        layout.append(
            (doc_id, start, length, len(tokens) // _ID_BYTES, len(ids) // _ID_BYTES)
        )
        ids += tokens[start * _ID_BYTES : (start + length) * _ID_BYTES]
    return {
        "sequence_id": sequence_id,
        "size_class": size_class,
        "ids": bytes(ids),
        "pieces": layout,
    }


def _pack_partition(
    settings: tuple[int, int, float],
    encode: Callable | None,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bins = HarmonicBins(*settings)
    sequence_ids = count(TaskContext.get().partitionId() << 33)

    def to_record_batch(closed_bins: Iterator[Bin]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [_build_sequence(next(sequence_ids), *bin_) for bin_ in closed_bins], schema
        )

    for batch in batches:
        for row_slice in bounded_slices(batch["content"]):
            content = batch["content"][row_slice]
            docs = zip(
                batch["doc_id"][row_slice].to_pylist(),
                (encode(content) if encode else content).to_pylist(),
            )
            doc_pieces = (
                Piece(doc_id, ids, 0, len(ids) // _ID_BYTES)
                for doc_id, ids in docs
                if ids
            )
            yield to_record_batch(
                bin_ for piece in doc_pieces for bin_ in bins.add(piece)
            )
    yield to_record_batch(bins.close())


def pack_harmonic(
    docs: DataFrame,
    capacity: int = 2048,
    classes: int = 16,
    slack: float = 0.01,
    id_column: str = "doc_id",
    content: str = "ids",
    encode: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Pack documents into one row per sequence: `sequence_id, size_class, ids` and the `pieces` layout.

    The `content` column holds token ids, or text if a `token_encoder` is passed as `encode`.

    Each token belongs to exactly one piece. Except for a partition's last sequence, padding is at most
    `slack * capacity` or `classes - 1` tokens, whichever is larger. Sequence ids are unique but not
    consecutive. Each partition is sorted first so that packing is deterministic across task retries.

    Rows with null or empty token ids are skipped. Rows with duplicate or null document ids are packed separately.
    """
    if not 1 <= classes <= capacity or not 0 <= slack < 1:
        raise ValueError(
            "classes must lie between 1 and the capacity, and slack between 0 and 1"
        )
    schema = StructType.fromDDL(_SEQUENCES_SCHEMA)
    content_expr = sanitize_text(content) if encode else col(content)
    return (
        docs.select(
            col(id_column).cast("bigint").alias("doc_id"), content_expr.alias("content")
        )
        .sortWithinPartitions("doc_id", "content")
        .mapInArrow(
            partial(
                _pack_partition,
                (capacity, classes, slack),
                encode,
                to_arrow_schema(schema),
            ),
            schema,
        )
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode to one row per piece: `sequence_id, size_class, doc_id, start, length, doc_tokens, offset, ids`."""
    pieces = sequences.select("sequence_id", "size_class", inline("pieces"), "ids")
    byte_offset, byte_length = (
        col(name).cast("int") * _ID_BYTES for name in ("offset", "length")
    )
    return pieces.withColumn("ids", substring("ids", byte_offset + 1, byte_length))


def pad_sequences(sequences: DataFrame, pad_id: int, capacity: int = 2048) -> DataFrame:
    """Right-pad `ids` to `capacity` tokens, unless the token count is already a power of two."""
    byte_length = octet_length("ids")
    padded = rpad(
        "ids", capacity * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.withColumn(
        "ids", when(bit_count(byte_length) == 1, col("ids")).otherwise(padded)
    )
