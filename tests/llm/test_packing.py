"""Tests for harmonic bin packing: each token is packed once, piece counts match the size class, and padding is low."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from mentionlake.llm.packing import (
    MIXED_SIZE_CLASS,
    HarmonicBins,
    Piece,
    pack_harmonic,
    pad_sequences,
    unpack_pieces,
)
from mentionlake.llm.queries import pack_documents, packed_pieces
from tests.llm.corpus import documents, edge_case_rows


def pack(lengths, capacity=2048, num_classes=16, slack=0.01):
    bins = HarmonicBins(capacity, num_classes, slack)
    closed_bins = [
        closed_bin
        for n, length in enumerate(lengths)
        for closed_bin in bins.add(Piece(n, b"", 0, length))
    ]
    return [*closed_bins, *bins.close()]


@pytest.mark.parametrize(
    "capacity, classes, slack",
    [(2048, 16, 0.01), (100, 7, 0.0), (64, 1, 0.5), (1, 1, 0)],
)
def test_bins_are_nearly_full_and_piece_counts_match_size_class(
    capacity, classes, slack
):
    rng = random.Random(3)
    lengths = [int(rng.lognormvariate(-1, 1.3) * capacity) + 1 for _ in range(3000)]
    bins = pack(lengths, capacity, classes, slack)
    packed_lengths = Counter()
    for bin_number, (size_class, pieces) in enumerate(bins, 1):
        padding = capacity - sum(piece.length for piece in pieces)
        assert (
            0
            <= padding
            <= (
                capacity
                if bin_number == len(bins)
                else max(slack * capacity, classes - 1)
            )
        )
        if size_class != MIXED_SIZE_CLASS:
            assert [capacity // piece.length for piece in pieces] == [
                size_class
            ] * size_class
        for piece in pieces:
            packed_lengths[piece.doc_id] += piece.length
    assert packed_lengths == dict(enumerate(lengths))


def test_documents_that_fill_their_slots_are_not_split():
    bins = pack([1024, 680, 2048, 682, 1020, 678])
    assert [(k, [piece.doc_id for piece in pieces]) for k, pieces in bins] == [
        (1, [2]),
        (2, [0, 4]),
        (3, [1, 3, 5]),
    ]


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, word_tokenizer):
    rows = edge_case_rows(5000)
    expected = Counter(
        (doc_id, position, token)
        for doc_id, text in rows
        for position, token in enumerate(
            [*word_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        )
    )
    pieces = unpack_pieces(pack_documents(documents(spark, rows))).collect()
    assert expected == Counter(
        (piece.doc_id, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n % 30, bytes(4 * (n * 7 % 23))) for n in range(60)] + [(99, None)]
    first, second = (
        pack_harmonic(
            spark.createDataFrame(ordered_rows, "doc_id int, ids binary").coalesce(1),
            16,
            4,
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert first == second


def test_pads_sequences_unless_length_is_power_of_two(spark):
    sequences = spark.createDataFrame(
        [(bytes(4 * n),) for n in (3, 4, 8)], "ids binary"
    )
    padded = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in pad_sequences(sequences, 9, 8).collect()
    ]
    assert padded == [[0] * 3 + [9] * 5, [0] * 4, [0] * 8]


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_query_covers_documents_and_sequences_without_gaps_or_overlaps(
    spark, samples, sample_texts, word_tokenizer
):
    pieces_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in (
        packed_pieces(spark, samples).orderBy("sequence_id", "offset").collect()
    ):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        pieces_by_doc[piece.doc_id].append(piece)
    assert max(sequence_lengths.values()) <= 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)
    for doc_id, text in sample_texts.items():
        ids = np.array(
            [*word_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        doc_offset = 0
        for piece in sorted(pieces_by_doc[doc_id], key=lambda piece: piece.start):
            assert (piece.start, piece.doc_tokens) == (doc_offset, len(ids))
            doc_offset += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : doc_offset])
        assert doc_offset == len(ids)
