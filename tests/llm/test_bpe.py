"""Tests for both BPE encoders and the decoder, checked against the `tokenizers` library."""

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from mentionlake.llm import bpe
from mentionlake.llm.arrays import MemoizedFunction
from mentionlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from mentionlake.llm.tokens import (
    from_id_array,
    read_tokenizer,
    to_id_array,
    token_ids,
    supports_word_splitting,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows

TOKENIZER_FILES = [WORD_TOKENIZER, BYTE_TOKENIZER]


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    source = " ".join(EDGE_CASE_TEXTS[1:-1])
    substrings = [
        source[start : start + length]
        for start in range(len(source))
        for length in (1, 1, 2, 14)
    ]
    return [
        "".join(rng.choices([*substrings, *" \n.,'" * 40], k=rng.randint(1, 30)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_on_edge_cases(spark, file):
    tokenizer_json = read_tokenizer(file)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rows = [*edge_case_rows(), *enumerate(random_texts(3000))]
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, rows), tokenizer_json), tokenizer_json
    )
    result = decoded_df.select(
        "text", "ids", "decoded", token_ids("text", tokenizer_json, end_id=7)
    ).collect()
    assert len(result) == len(rows)
    for text, ids, decoded, ids_with_eos in result:
        expected = reference_token_ids(tokenizer, text)
        assert (ids, ids_with_eos) == (
            as_bytes(expected),
            as_bytes([*expected, 7]),
        ), text
        assert decoded == tokenizer.decode(expected, skip_special_tokens=False)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_decode_matches_reference_on_random_ids(file):
    tokenizer_json = read_tokenizer(file)
    rng = random.Random(2)
    sequences = [
        [rng.randrange(limit) for _ in range(9)] for limit in (256, 52_000) * 200
    ]
    decoded = bpe.Decoder(tokenizer_json)(
        pa.array([None, *map(as_bytes, sequences)])
    ).to_pylist()
    assert decoded == [
        "",
        *Tokenizer.from_str(tokenizer_json).decode_batch(
            sequences, skip_special_tokens=False
        ),
    ]


def test_splits_words_at_byte_pairs_absent_from_vocabulary():
    encoder = bpe.Encoder(read_tokenizer(BYTE_TOKENIZER))
    boundaries = encoder.forced_boundaries(np.array(list(b"theqZebra")))
    assert np.flatnonzero(boundaries).tolist() == [0, 4]


def test_encodes_whole_texts_when_word_splitting_is_unsupported(spark):
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    assert supports_word_splitting(config)
    config["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
    assert not supports_word_splitting(config)
    tokenizer_json = json.dumps(config)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS), 1)
    for row in (
        bpe.encode(docs, tokenizer_json)
        .withColumn("theirs", token_ids("text", tokenizer_json))
        .collect()
    ):
        assert (
            row.ids == row.theirs == as_bytes(reference_token_ids(tokenizer, row.text))
        )


def test_rejects_out_of_order_merge_rules():
    with pytest.raises(ValueError, match="later rule"):
        bpe.MergeRules({"a": 0, "aa": 1, "aaa": 2}, [["aa", "a"], ["a", "a"]])


def test_full_cache_still_returns_results_for_all_keys():
    computed_keys = []

    def to_upper(keys: pa.Array) -> pa.Array:
        computed_keys.extend(keys.to_pylist())
        return pa.array([key.upper() for key in keys.to_pylist()], pa.large_binary())

    memoized = MemoizedFunction(to_upper, most_bytes=45)
    for keys in ([b"a", b"b", b"a"], [b"c", b"b"], [b"c", b"a"]):
        assert memoized(pa.array(keys, pa.large_binary())).to_pylist() == [
            key.upper() for key in keys
        ]
    assert computed_keys == [b"a", b"b", b"c", b"c"]


def test_ids_convert_to_and_from_arrays(spark):
    df = spark.createDataFrame(
        [([1, 70_000, 2**32 - 1],), ([],), (None,)], "ids array<bigint>"
    )
    assert [
        row[0] for row in df.select(to_id_array(from_id_array(col("ids")))).collect()
    ] == [
        [1, 70_000, 2**32 - 1],
        [],
        [],
    ]


def test_empty_input_returns_no_rows(spark):
    tokenizer_json = read_tokenizer(WORD_TOKENIZER)
    assert (
        bpe.decode(
            bpe.encode(documents(spark, []), tokenizer_json), tokenizer_json
        ).collect()
        == []
    )


def test_query_digests_match_reference_tokenizer(
    spark, samples, sample_texts, word_tokenizer
):
    rows = bpe_round_trip(spark, samples).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for doc_id, *digest in rows:
        ids = reference_token_ids(word_tokenizer, sample_texts[doc_id])
        decoded = word_tokenizer.decode(ids, skip_special_tokens=False).encode()
        assert digest == [
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (as_bytes(ids), decoded)),
        ]
