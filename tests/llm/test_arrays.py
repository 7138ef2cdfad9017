"""Tests for the memoization cache shared by word-level operators, checked against uncached results."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from mentionlake.llm import arrays


def binary_array(values) -> pa.Array:
    return pa.array(list(values), pa.large_binary())


def count_computations(cache_bytes: int) -> Counter:
    """Count how often a memoized function computes each key over many calls, verifying every result."""
    rng, compute_counts = random.Random(8), Counter()
    words = [
        b"",
        b"\0",
        b"\0\0",
        b"x" * 3000,
        *(rng.randbytes(rng.randint(1, 9)) for _ in range(500)),
    ]

    def double_keys(keys: pa.Array) -> pa.Array:
        compute_counts.update(keys.to_pylist())
        return binary_array(key * 2 for key in keys.to_pylist())

    memoized = arrays.MemoizedFunction(double_keys, cache_bytes)
    for batch in [
        *(rng.choices(words, k=size) for size in range(0, 300, 10)),
        words,
        words,
    ]:
        assert memoized(binary_array(batch)).to_pylist() == [key * 2 for key in batch]
    return compute_counts


def test_computes_each_key_once_within_cache_limit():
    assert set(count_computations(1 << 20).values()) == {1}


@pytest.mark.parametrize("most_bytes, remembers", [(0, False), (4000, True)])
def test_recomputes_keys_beyond_cache_limit(most_bytes, remembers):
    counts = count_computations(most_bytes).values()
    assert (min(counts) == 1) == remembers and max(counts) > 1
