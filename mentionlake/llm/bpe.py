"""Byte-level BPE encoding, using forced-boundary splitting, and decoding.

If two bytes are never adjacent in a vocabulary token, no merge can join them, so a word can be split
between them. The resulting fragments are deduplicated and merged independently in a vectorized batch,
and their token ids are concatenated. The `tokenizers` library is used only for the Unicode normalization
and pre-tokenization configured in the tokenizer file; the ids match its output without special tokens.
"""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from mentionlake.llm.arrays import (
    MemoizedFunction,
    flatten,
    map_parts,
    lengths_to_offsets,
    parent_indices,
    unflatten,
)
from mentionlake.llm.columns import map_slices, broadcast_function, sanitize_text
from mentionlake.llm.tokens import (
    BYTE_CHARACTERS,
    CODE_POINT_TO_BYTE,
    ID_TYPE,
    spelled_bytes,
    get_component_steps,
    word_ends,
    supports_word_splitting,
)

_NO_MERGE = np.iinfo(np.int32).max
_FRAGMENT_CACHE_BYTES = 16 << 20

# Before merging, a symbol is a byte, an end-of-word byte, or an added token.
_WORD_END, _FIRST_ADDED = 256, 512


class MergeRules:
    """Applies a vocabulary's BPE merge rules to a batch of fragments."""

    def __init__(self, vocab: dict[str, int], merges: list):
        pairs = [rule.split(" ") if isinstance(rule, str) else rule for rule in merges]
        merge_table = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        left, right, self._merged = np.array(merge_table, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merge_table))
        producer_ranks = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(producer_ranks, self._merged, ranks)
        if np.any(np.maximum(producer_ranks[left], producer_ranks[right]) >= ranks):
            raise ValueError("a merge rule uses a token that a later rule makes")
        keys = left << 32 | right
        # If a pair has duplicate rules, the last one takes precedence.
        order = np.lexsort((-ranks, keys))
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)

    def _rank_at(
        self, ids: np.ndarray, fragment_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the token at each position and the next token in the same fragment."""
        next_pos = np.minimum(positions + 1, len(ids) - 1)
        keys = ids[positions].astype(np.int64) << 32 | ids[next_pos]
        idx = np.searchsorted(self._keys, keys)
        can_merge = (
            (self._keys[idx] == keys)
            & (next_pos > positions)
            & (fragment_ids[next_pos] == fragment_ids[positions])
        )
        return np.where(can_merge, self._ranks[idx], _NO_MERGE)

    def __call__(self, fragments: pa.Array) -> pa.Array:
        """Repeatedly apply each fragment's lowest-rank merge to all matching pairs, from left to right."""
        ids, offsets = flatten(fragments, ID_TYPE)
        ids = ids.copy()
        fragment_ids = parent_indices(offsets).astype(np.int32)
        ranks = self._rank_at(ids, fragment_ids, np.arange(len(ids)))
        finished = [(ids[:0], fragment_ids[:0])]
        while len(ids):
            starts = np.flatnonzero(np.diff(fragment_ids, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            is_active = min_ranks != _NO_MERGE
            finished.append((ids[~is_active], fragment_ids[~is_active]))

            positions = np.flatnonzero(is_active & (ranks == min_ranks))
            # In a run such as "aaaa", skip every other match because it overlaps the previous merge.
            run_start = np.maximum.accumulate(
                np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
            )
            positions = positions[(positions - run_start) % 2 == 0]
            ids[positions] = self._merged[ranks[positions]]
            ranks[positions] = ranks[np.maximum(positions - 1, 0)] = -1
            is_active[positions + 1] = False
            ids = ids[is_active]
            fragment_ids = fragment_ids[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._rank_at(ids, fragment_ids, stale)

        ids, fragment_ids = map(np.concatenate, zip(*finished))
        lengths = np.bincount(fragment_ids, minlength=len(fragments))
        return unflatten(
            ids[np.argsort(fragment_ids, kind="stable")], lengths_to_offsets(lengths)
        )


class Encoder:
    """Encodes an array of texts as token ids. Raises `ValueError` for an unsupported tokenizer."""

    def __init__(self, tokenizer: str):
        config = json.loads(tokenizer)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or any(
                model.get(name)
                for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or all(
                step["type"] != "ByteLevel"
                for step in get_component_steps(config["pre_tokenizer"])
            )
            or any(
                token[name]
                for token in added_tokens
                for name in ("single_word", "lstrip", "rstrip")
            )
            or (
                config["normalizer"]
                and any(token["normalized"] for token in added_tokens)
            )
        ):
            raise ValueError(
                "only plain byte-level BPE tokenizers with literal added tokens are supported"
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = [
            *BYTE_CHARACTERS,
            *(character + suffix for character in BYTE_CHARACTERS),
        ]
        if not vocab.keys() >= set(alphabet):
            raise ValueError("the vocabulary lacks a token for some bytes")

        self._by_word = supports_word_splitting(config)
        self._symbol_ids = np.array(
            [*map(vocab.get, alphabet), *(t["id"] for t in added_tokens)], ID_TYPE
        )
        self._added = {
            token["content"]: _FIRST_ADDED + i for i, token in enumerate(added_tokens)
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._text_rules = json.dumps(
            {**config, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )

        token_bytes = [spelled_bytes(token.removesuffix(suffix)) for token in vocab]
        data, offsets = flatten(pa.array(token_bytes, pa.large_binary()))
        same_token = np.diff(parent_indices(offsets)) == 0
        self._adjacent = np.zeros((256, 256), bool)
        self._adjacent[data[:-1][same_token], data[1:][same_token]] = True

        self._fragments = MemoizedFunction(
            MergeRules(vocab, model["merges"]), _FRAGMENT_CACHE_BYTES
        )
        self._words = MemoizedFunction(self._encode_each)

    @cached_property
    def _splitter(self) -> Tokenizer:
        return Tokenizer.from_str(self._text_rules)

    def _symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Normalize and pre-tokenize the texts, returning their symbols and per-text offsets."""
        normalizer = self._splitter.normalizer
        split = self._splitter.pre_tokenizer.pre_tokenize_str
        words, word_offsets = [], [0]
        for text in texts.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            for part in self._added_pattern.split(text):
                if part in self._added:
                    words.append(chr(self._added[part]))
                elif part:
                    words += [
                        word
                        for word, _ in split(
                            normalizer.normalize_str(part) if normalizer else part
                        )
                    ]
            word_offsets.append(len(words))

        symbol_lookup = np.arange(len(self._symbol_ids))
        symbol_lookup[list(CODE_POINT_TO_BYTE)] = list(CODE_POINT_TO_BYTE.values())
        symbols = symbol_lookup[
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ]
        offsets = lengths_to_offsets(list(map(len, words)))
        end_positions = offsets[1:] - 1
        symbols[end_positions[symbols[end_positions] < _FIRST_ADDED]] += _WORD_END
        return symbols, offsets[word_offsets]

    def forced_boundaries(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the symbols that can never merge with the previous symbol."""
        left, right = symbols[:-1], symbols[1:]
        is_boundary = np.ones(len(symbols), bool)
        is_boundary[1:] = (
            (left >= _WORD_END)
            | (right >= _FIRST_ADDED)
            | ~self._adjacent[left % 256, right % 256]
        )
        return is_boundary

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        symbols, offsets = self._symbols(texts)
        return map_parts(
            self._symbol_ids[symbols],
            offsets,
            self.forced_boundaries(symbols),
            self._fragments,
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return self._encode_each(texts)
        data, offsets = flatten(texts)
        return map_parts(data, offsets, word_ends(data), self._words)


class Decoder:
    """Decodes token id sequences to text: byte-level, or as space-separated tokens if no decoder is configured."""

    def __init__(self, tokenizer: str):
        config = json.loads(tokenizer)
        decoder = config["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"the decoder {decoder['type']} is not supported")
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        to_bytes = spelled_bytes if decoder else str.encode
        # The last entry is a null sentinel for all ids past the end of the vocabulary.
        token_bytes = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._separator = b"" if decoder else b" "

    def __call__(self, sequences: pa.Array) -> pa.Array:
        ids, offsets = flatten(sequences, ID_TYPE)
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        separator = pa.scalar(self._separator, pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()],
            pa.large_string(),
        )


def encode(
    docs: DataFrame, tokenizer: str, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Add a column of untruncated token ids using the JSON `tokenizer`, without a shuffle.

    Null and empty texts produce no tokens. A literal occurrence of an added token is encoded as that token.
    Rows are encoded independently, so duplicate rows and null document ids are preserved.
    """
    return docs.withColumn(
        output,
        map_slices(
            sanitize_text(text), broadcast_function(Encoder(tokenizer)), "binary"
        ),
    )


def decode(
    df: DataFrame, tokenizer: str, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Add a column of text decoded from each row's token ids, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return df.withColumn(
        output, map_slices(col(ids), broadcast_function(Decoder(tokenizer)), "string")
    )


def round_trip(
    docs: DataFrame, tokenizer: str, text: str = "text", output: str = "coded"
) -> DataFrame:
    """Add a struct column of `ids, decoded` that shows what tokenization preserves of each text.

    Equivalent to `encode` followed by `decode`, but uses one Python worker per task instead of two.
    """
    encoder = Encoder(tokenizer)
    decoder = Decoder(tokenizer)

    def encode_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    return docs.withColumn(
        output,
        map_slices(
            sanitize_text(text),
            broadcast_function(encode_decode),
            "ids binary, decoded string",
        ),
    )
