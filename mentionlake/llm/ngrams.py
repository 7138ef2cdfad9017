"""Hashed character n-gram features for the text classifiers."""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mentionlake.llm.arrays import (
    flatten,
    mix_hashes,
    lengths_to_offsets,
    parent_indices,
)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as a flat array, along with per-text offsets."""
    codepoints = np.frombuffer(
        str(flatten(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return codepoints, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def pad_with_spaces(words: pa.Array) -> pa.Array:
    """Pad each word with a space on both sides so that n-grams capture word boundaries."""
    space, separator = (pa.scalar(text, words.type) for text in (" ", ""))
    return pc.binary_join_element_wise(space, words, space, separator)


def character_ngrams(
    words: pa.Array, orders: Collection[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and source word index of every n-gram of the given orders."""
    codepoints, offsets = code_points(words)
    word_idx = parent_indices(offsets)
    hashes = np.ones(len(codepoints) + 1, np.uint64)
    ngrams = []
    for order in range(1, max(orders) + 1):
        hashes = mix_hashes(hashes[:-1] + codepoints[order - 1 :])
        if order in orders:
            within_word = word_idx[: len(hashes)] == word_idx[order - 1 :]
            ngrams.append((hashes[within_word], word_idx[order - 1 :][within_word]))
    hashes, word_idx = map(np.concatenate, zip(*ngrams))
    return hashes, word_idx
