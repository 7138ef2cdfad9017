"""Word shingle sets, and the compact sketches that a similarity join shuffles instead of the full sets."""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mentionlake.llm.arrays import (
    bounded_slices,
    mix_hashes,
    lengths_to_offsets,
    parent_indices,
)

# Shingles are counted in a fixed number of hash buckets, so many shingles share a bucket.
COUNT_BUCKETS = 1 << 20

SKETCH_SCHEMA = (
    "size bigint, digest binary, typicality float, bitmap binary, prefix array<bigint>"
)

_LEAST_BITS, _MOST_BITS = 1 << 6, 1 << 17


def exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased `width`-word shingles. With fewer words, they form one shingle."""
    words = text.lower().split()
    return set(zip(*(words[i:] for i in range(min(width, len(words))))))


def hashed_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the `exact_shingles` of each text, hashed to sorted 64-bit tokens.

    A token's high byte decreases with shingle length, so long shingles, which tend to be rare, sort first.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    vocab_lengths = pc.binary_length(encoded.dictionary).to_numpy()
    word_ids = encoded.indices.to_numpy()
    is_word = vocab_lengths[word_ids] > 0
    word_ids = word_ids[is_word]
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]

    # Separate texts with `width` empty words, which also pad the single shingle of a short text.
    padded_size = len(word_ids) + len(texts) * width
    positions = np.arange(len(word_ids)) + parent_indices(offsets) * width
    word_hashes, word_lengths = np.zeros((2, padded_size + width), np.uint64)
    word_hashes[positions], word_lengths[positions] = (
        vocab_hashes[word_ids],
        vocab_lengths[word_ids],
    )
    hashes, lengths = np.zeros((2, padded_size), np.uint64)
    for i in range(width):
        hashes = mix_hashes(hashes ^ word_hashes[i : i + padded_size])
        lengths += word_lengths[i : i + padded_size]
    tokens = (255 - np.minimum(lengths, 255)) << 56 | hashes >> 8

    for i, (offset, num_words) in enumerate(
        zip(offsets.tolist(), np.diff(offsets).tolist())
    ):
        start = offset + i * width
        text_tokens = np.sort(
            tokens[start : start + max(num_words - width + 1, min(num_words, 1))]
        )
        yield np.delete(
            text_tokens, np.flatnonzero(text_tokens[1:] == text_tokens[:-1])
        )


def count_cells(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the shingles per hash bucket (`cell`) in a partition of texts."""
    counts = np.zeros(COUNT_BUCKETS, np.int64)
    for batch in batches:
        for rows in bounded_slices(batch["text"]):
            tokens = np.concatenate(list(hashed_shingles(batch["text"][rows], width)))
            np.add.at(counts, tokens & (COUNT_BUCKETS - 1), 1)
    buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": buckets.astype(np.int32), "shingles": counts[buckets]}
    )


class Sketcher:
    """Builds one `SKETCH_SCHEMA` row per text, using corpus-wide shingle counts per hash bucket.

    `prefix` is used for prefix filtering: it holds a set's first tokens in a global order, enough that two
    similar sets must share one. Any order is correct; this one puts tokens from unusually frequent buckets
    last, so common phrases do not generate candidate pairs. Among near-duplicates, the original has the
    highest `typicality`.
    """

    def __init__(self, width: int, threshold: Fraction, counts: np.ndarray):
        self._width, self._threshold = width, threshold
        median = np.median(counts)
        noise = max(4 * np.median(np.abs(counts - median)), 1)
        self._level = np.ceil(np.log2(np.maximum((counts - median) / noise, 1))).astype(
            np.uint8
        )
        self._log_count = np.log1p(counts).astype(np.float32)

    def _sketch(self, tokens: np.ndarray) -> tuple:
        size = len(tokens)
        buckets = (tokens & (COUNT_BUCKETS - 1)).astype(np.intp)
        prefix_indices = np.argsort(self._level[buckets], kind="stable")[
            : size - ceil(self._threshold * size) + 1
        ]
        bits = np.zeros(min(max(4 << size.bit_length(), _LEAST_BITS), _MOST_BITS), bool)
        bits[tokens // COUNT_BUCKETS & (len(bits) - 1)] = True
        return (
            size,
            xxhash.xxh3_128_digest(tokens),
            float(self._log_count[buckets].sum()) / max(size, 1),
            np.packbits(bits, bitorder="little").tobytes(),
            tokens[prefix_indices].view(np.int64),
        )

    def __call__(self, texts: pa.Array) -> list[tuple]:
        return [self._sketch(tokens) for tokens in hashed_shingles(texts, self._width)]
