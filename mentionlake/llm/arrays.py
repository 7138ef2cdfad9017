"""Convert Arrow string and binary columns to flat NumPy arrays for vectorised processing on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
CACHE_BYTES = 48 << 20


def flatten(values: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the items of all values as one flat array, plus the value offsets. Nulls are treated as empty."""
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return items, (offsets - offsets[0]) // items.itemsize


def unflatten(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build one binary value per pair of consecutive offsets. This is the zero-copy inverse of `flatten`."""
    byte_offsets = np.asarray(offsets, np.int64) * items.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent value for each flattened item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def bounded_slices(values: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `most_bytes` each. An oversized value gets its own slice.

    Workers are reused across tasks, and Arrow's default pool retains freed memory that NumPy could use. Arrow
    is therefore switched to the system allocator, and unused memory is released before and after every batch.
    """
    _release_freed_memory()
    yield from bounded_ranges(flatten(values)[1], most_bytes)
    _release_freed_memory()


def _release_freed_memory() -> None:
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def bounded_ranges(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def map_parts(
    items: np.ndarray,
    offsets: np.ndarray,
    split_mask: np.ndarray,
    func: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Split each value before the items flagged in `split_mask`, map the parts to bytes, and concatenate per value."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    part_offsets = np.flatnonzero(is_boundary)
    mapped, mapped_offsets = flatten(func(unflatten(items, part_offsets)))
    return unflatten(mapped, mapped_offsets[np.searchsorted(part_offsets, offsets)])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


class MemoizedFunction:
    """Memoize a vectorised binary-to-binary function, computing only the distinct uncached keys.

    Caches the first `CACHE_BYTES` of keys and results without eviction, since frequent keys tend to appear early.
    """

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], most_bytes: int = CACHE_BYTES
    ):
        self._compute, self._most_bytes = func, most_bytes
        self._keys = self._results = pa.chunked_array([], pa.large_binary())

    def __call__(self, keys: pa.Array) -> pa.Array:
        if not len(keys):
            return keys
        encoded = keys.dictionary_encode()
        dict_indices = pc.index_in(self._keys, value_set=encoded.dictionary)
        hit_indices = dict_indices.drop_null().to_numpy()
        results = self._results.filter(dict_indices.is_valid()).chunks
        miss_indices = np.delete(np.arange(len(encoded.dictionary)), hit_indices)
        if len(miss_indices):
            new_keys = encoded.dictionary.take(miss_indices)
            results.append(self._compute(new_keys))
            self._remember(new_keys, results[-1])
        result_indices = np.empty(len(encoded.dictionary), np.int32)
        result_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(result_indices)
        )
        return pa.concat_arrays(results).take(
            result_indices[encoded.indices.to_numpy()]
        )

    def _remember(self, keys: pa.Array, results: pa.Array) -> None:
        if (
            sum(array.nbytes for array in (self._keys, self._results, keys, results))
            <= self._most_bytes
        ):
            self._keys = pa.chunked_array([*self._keys.chunks, keys])
            self._results = pa.chunked_array([*self._results.chunks, results])
