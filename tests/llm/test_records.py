"""Tests for binary records: byte layout, indexing and the write/read round trip."""

import random
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from mentionlake.llm.checksums import crc32c
from mentionlake.llm.queries import token_records
from mentionlake.llm.records import RecordSet

SEQUENCES = [
    *((n, list(range(n % 9))) for n in range(40, 0, -1)),
    (-5, [70_000, 2**32 - 1]),
    (7, list(range(7))),
    (7, [9, 9]),
    (41, None),
    (42, list(range(60_000)) * 12),
    (None, [3]),
]


def plain_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked_crc_bytes(data: bytes) -> bytes:
    crc = plain_crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def write(spark, output_dir, sequences, **options) -> RecordSet:
    rows = [
        (key, None if ids is None else np.array(ids, "<u4").tobytes(), {}, "x")
        for key, ids in sequences
    ]
    df = spark.createDataFrame(
        rows, "doc_id bigint, ids binary, key map<int,int>, content string"
    )
    return RecordSet(spark, str(output_dir)).write(df, **options)


def test_crc32c_matches_reference():
    assert crc32c([b"123456789"])[0] == 0xE3069283
    messages = [
        random.Random(n).randbytes(n) for n in (4, 5, 127, 128, 129, 256, 1000, 9001)
    ]
    assert crc32c(messages).tolist() == list(map(plain_crc32c, messages))


def test_record_is_framed_with_length_and_masked_checksums(spark, tmp_path):
    write(spark, tmp_path, [(9, [1, 258])], shards=1)
    payload = struct.pack("<q?BHH", 9, True, 2, 1, 258)
    length = struct.pack("<Q", len(payload))
    (shard,) = tmp_path.glob("*.records")
    assert shard.read_bytes() == length + masked_crc_bytes(
        length
    ) + payload + masked_crc_bytes(payload)


def test_edge_case_rows_round_trip_with_ordered_and_shuffled_reads(spark, tmp_path):
    records = write(spark, tmp_path / "with space é", SEQUENCES, shards=4)
    ordered = records.read(records.index().orderBy("shard", "offset")).collect()
    expected = Counter(
        (key, np.array(ids or [], "<u4").tobytes()) for key, ids in SEQUENCES
    )
    assert Counter((row.key, row.ids) for row in ordered) == expected
    assert [row.key for row in ordered] == [
        None,
        *sorted(key for key, _ in SEQUENCES[:-1]),
    ]
    assert [row.start for row in ordered] == [
        0,
        *np.cumsum([len(row.ids) // 4 for row in ordered[:-1]]),
    ]

    shuffled = records.read_shuffled(seed=1).collect()
    assert shuffled != ordered and Counter(shuffled) == Counter(ordered)
    assert (
        shuffled
        == records.read_shuffled(seed=1).collect()
        != records.read_shuffled(seed=2).collect()
    )


@pytest.mark.parametrize("place", [0, 9, 23, -1])
def test_detects_corrupt_byte(spark, tmp_path, place):
    records = write(spark, tmp_path, [(1, [1, 2, 3])], shards=1)
    (shard,) = tmp_path.glob("*.records")
    # Flip one bit to simulate corruption.
    data = bytearray(shard.read_bytes())
    data[place] ^= 1
    shard.write_bytes(data)
    with pytest.raises(PythonException, match="corrupt record at byte 0"):
        records.read().collect()


def test_empty_input_writes_empty_record_set_that_cannot_be_overwritten(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        RecordSet(spark, str(tmp_path)).read()
    assert write(spark, tmp_path, []).read().collect() == []
    with pytest.raises(FileExistsError):
        write(spark, tmp_path, [(1, [1])])


def test_query_token_ids_match_reference_tokenizer(
    spark, samples, sample_texts, byte_tokenizer
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array(
            [*byte_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_records(spark, samples).collect())) == expected
