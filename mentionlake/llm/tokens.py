"""Encode text as token ids with the `tokenizers` library.

Throughout this package, a sequence of ids is stored as one binary value of little-endian unsigned 32-bit
integers, which a training data loader can memory-map and Spark treats as opaque bytes.
`to_id_array` and `from_id_array` convert to and from `array<bigint>`.
"""

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer

from mentionlake.llm.arrays import (
    MemoizedFunction,
    bounded_slices,
    flatten,
    map_parts,
    lengths_to_offsets,
    unflatten,
)
from mentionlake.llm.columns import map_slices, broadcast_function, sanitize_text

ID_TYPE = np.dtype("<u4")

_WORDS_PER_TEXT, _BYTES_PER_CALL = 100, 64 << 10
# Cached words are looked up once per slice, so use large slices to amortize the lookups.
TOKENIZER_SLICE_BYTES = 4 << 20

# Normalizers and a split pattern that are known never to cross a word boundary.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def _byte_characters() -> list[str]:
    """Build the byte-level BPE alphabet: visible bytes map to themselves, the rest to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte)) if byte in remapped else chr(byte)
        for byte in range(256)
    ]


BYTE_CHARACTERS = _byte_characters()
CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_CHARACTERS)}


def spelled_bytes(token: str) -> bytes:
    """Decode a byte-level token to raw bytes. A token with characters outside that alphabet is UTF-8 encoded."""
    if all(ord(char) in CODE_POINT_TO_BYTE for char in token):
        return token.translate(CODE_POINT_TO_BYTE).encode("latin-1")
    return token.encode()


def read_tokenizer(path: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON. A relative `path` is resolved against `directory`, by default `$TOKENIZER_DIR`."""
    return Path(directory or os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )


def get_component_steps(component: dict | None) -> list[dict]:
    """Return the steps of a normalizer or pre-tokenizer, which may be None, a single step or a sequence."""
    if component is None:
        return []
    return component.get("normalizers", component.get("pretokenizers", [component]))


def supports_word_splitting(config: dict) -> bool:
    """Return whether text can be split at `word_ends` without changing its token ids."""
    pre_tokenizers = get_component_steps(config["pre_tokenizer"])
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_component_steps(config["normalizer"])
        )
        and any(
            step == _WORD_SPLIT or step.get("use_regex") for step in pre_tokenizers[:1]
        )
        and all(
            step == _WORD_SPLIT or step["type"] == "ByteLevel"
            for step in pre_tokenizers
        )
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and not config["model"].get("dropout")
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(" \n.,")
            for token in config["added_tokens"]
        )
    )


def word_ends(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that are guaranteed to follow the end of a word.

    These are spaces and line feeds after a character known not to be whitespace, and full stops and
    commas after an ASCII letter.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # Non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    after_non_space = (
        ((prev1 > 0x20) & (prev1 < 0x7F))
        | ((prev2 > 0xC2) & (prev2 < 0xE0))
        | (prev3 > 0xE3)
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(".")) | (data == ord(","))
    return (after_non_space & is_space) | (after_letter & is_punct)


def _count_visible_bytes(config: dict) -> np.ndarray | None:
    """Count the bytes above 0x20 for each token id. Return None unless the tokens represent every input byte."""
    model = config["model"]
    suffix = model.get("end_of_word_suffix") or ""
    if (
        model["type"] != "BPE"
        or model.get("continuing_subword_prefix")
        or all(
            step["type"] != "ByteLevel"
            for step in get_component_steps(config["pre_tokenizer"])
        )
        or any(
            char + end not in model["vocab"]
            for char in BYTE_CHARACTERS
            for end in ("", suffix)
        )
    ):
        return None
    bytes_by_id = {
        token_id: spelled_bytes(token.removesuffix(suffix))
        for token, token_id in model["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return np.array(
        [
            sum(byte > 0x20 for byte in bytes_by_id.get(i, b""))
            for i in range(max(bytes_by_id) + 1)
        ]
    )


class _LibraryEncoder:
    """Wraps a `Tokenizer`, caching the ids of each distinct word when safe and encoding full texts otherwise."""

    def __init__(self, tokenizer_json: str, end_id: int | None):
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._end_id = end_id
        self._by_word = supports_word_splitting(config)
        self._normalizes = bool(config["normalizer"])
        self._visible = _count_visible_bytes(config)
        self._words = MemoizedFunction(
            self._encode_each if self._visible is None else self._encode_together
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        chunks = []
        for rows in bounded_slices(texts, _BYTES_PER_CALL):
            ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    strings[rows], add_special_tokens=False
                )
            ]
            flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE)
            chunks.append(unflatten(flat_ids, lengths_to_offsets(list(map(len, ids)))))
        return pa.concat_arrays(chunks)

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode words as concatenated runs, then split the ids back into words by byte length.

        Equivalent to `_encode_each` at half the cost. Words are concatenated only at guaranteed word boundaries,
        and only after a word whose length normalization preserves: one containing only ASCII and Latin letters
        with the lead byte C3.
        """
        data, offsets = flatten(words)
        continues_run = word_ends(data)[offsets[:-1]] & (
            np.arange(len(words)) % _WORDS_PER_TEXT > 0
        )
        if self._normalizes:
            continues_run[1:] &= ~np.logical_or.reduceat(
                (data > 0xC0) & (data != 0xC3), offsets[:-1]
            )[:-1]
        run_starts = np.flatnonzero(~continues_run)
        run_idx = np.cumsum(~continues_run) - 1
        ids, run_offsets = flatten(
            self._encode_each(unflatten(data, offsets[[*run_starts, -1]])), ID_TYPE
        )

        token_pos = lengths_to_offsets(self._visible[ids])
        word_pos = lengths_to_offsets(data > 0x20)[offsets[:-1]]
        splits = np.searchsorted(
            token_pos,
            token_pos[run_offsets[run_idx]] + word_pos - word_pos[run_starts][run_idx],
        )
        return unflatten(
            ids,
            np.append(np.where(continues_run, splits, run_offsets[run_idx]), len(ids)),
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten(texts)
        encoded = (
            map_parts(data, offsets, word_ends(data), self._words)
            if self._by_word
            else self._encode_each(texts)
        )
        if self._end_id is None:
            return encoded
        ids, offsets = flatten(encoded, ID_TYPE)
        return unflatten(
            np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(len(offsets))
        )


def token_encoder(
    tokenizer_json: str, end_id: int | None = None
) -> Callable[[pa.Array], pa.Array]:
    """Return a broadcast function that encodes texts as token ids, appending `end_id` to each if given.

    The tokenizer does not truncate, pad or add special tokens. Null and empty texts produce no ids except `end_id`.
    """
    return broadcast_function(_LibraryEncoder(tokenizer_json, end_id))


def token_ids(
    text: Column | str, tokenizer_json: str, end_id: int | None = None
) -> Column:
    """Encode the full text with `token_encoder` and return its token ids as a binary column."""
    return map_slices(
        sanitize_text(text),
        token_encoder(tokenizer_json, end_id),
        "binary",
        TOKENIZER_SLICE_BYTES,
    )


def token_count(ids: Column | str) -> Column:
    return (octet_length(ids) / ID_TYPE.itemsize).cast("bigint")


def to_id_array(ids: Column) -> Column:
    """Convert binary token ids to `array<bigint>`. Null becomes an empty array."""

    def convert(values: pa.Array) -> pa.Array:
        flat_ids, offsets = flatten(values, ID_TYPE)
        return pa.LargeListArray.from_arrays(offsets, flat_ids.astype(np.int64))

    return map_slices(ids, convert, "array<bigint>")


def from_id_array(ids: Column) -> Column:
    """Convert an integer array to binary token ids. Null becomes empty; null or negative elements raise an error."""

    def convert(lists: pa.Array) -> pa.Array:
        flat_ids = lists.flatten().cast(pa.uint32()).to_numpy()
        return unflatten(
            flat_ids, lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        ).cast(pa.binary())

    return arrow_udf(convert, "binary")(ids)
