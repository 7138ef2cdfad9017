"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams, and the language assigned by a lexicon.
Learned transition weights link adjacent words, and forward-backward computes each word's language
probabilities, so a text can switch language at any word.

Corpora only provide document-level labels. To learn language switches, the CRF is trained on sequences
built by concatenating passages from documents in different languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from math import ceil
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_join,
    col,
    create_map,
    desc,
    explode,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from mentionlake.llm.arrays import (
    MemoizedFunction,
    flatten,
    mix_hashes,
    lengths_to_offsets,
    parent_indices,
    bounded_ranges,
    unflatten,
)
from mentionlake.llm.columns import map_slices, broadcast_function, sanitize_text
from mentionlake.llm.crf import Features, fit_crf, forward_backward
from mentionlake.llm.ngrams import character_ngrams, code_points
from mentionlake.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 256

NGRAM_ORDERS = (1, 2, 3, 4)
AFFIX_LENGTHS = (1, 2, 3)
HASHED_FEATURES = 1 << 17

# The lexicon maps each word to its most frequent language and one of `_LEXICON_GRADES` confidence levels.
_LEXICON_WORDS = 50_000
_LEXICON_MIN_COUNT = 5
_LEXICON_GRADES = 3
_PASSAGES_PER_SEQUENCE, _PASSAGES_PER_STEP = 2, 48
_SLICE_BYTES_BY_LANGUAGES = 4 << 20
# Features use on the order of 100x the memory of their words, so uncached words are scored in small batches.
_WORD_BYTES_PER_CALL = 64 << 10

_RESULT = "struct<lang: string, score: double, spans: array<struct<lang: string, start: long, end: long>>>"


class Words(NamedTuple):
    """Words from a batch of texts, with per-text offsets and each word's start and end in code points."""

    spellings: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words: runs of letters and combining marks that contain at least one letter."""
    codepoints, text_offsets = code_points(texts)
    class_lookup = np.zeros(int(codepoints.max(initial=127)) + 1, np.int8)
    for codepoint in (*range(128), *np.unique(codepoints[codepoints > 127]).tolist()):
        class_lookup[codepoint] = "ML".find(category(chr(codepoint))[0]) + 1
    char_classes = class_lookup[codepoints]
    boundaries = np.flatnonzero(np.diff(char_classes > 0, prepend=False, append=False))
    # Split at text boundaries so the last word of one text does not merge with the first word of the next.
    inner_offsets = np.unique(
        text_offsets[(text_offsets > 0) & (text_offsets < len(codepoints))]
    )
    splits = np.repeat(
        inner_offsets[
            (char_classes[inner_offsets - 1] > 0) & (char_classes[inner_offsets] > 0)
        ],
        2,
    )
    boundaries = np.insert(boundaries, np.searchsorted(boundaries, splits), splits)
    boundaries = boundaries[
        np.repeat(np.maximum.reduceat(char_classes, boundaries[::2]) == 2, 2)
    ]

    data = flatten(texts)[0]
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    words = unflatten(data, np.append(byte_offsets[boundaries], len(data))).take(
        np.arange(0, len(boundaries), 2)
    )
    offsets = np.searchsorted(boundaries[::2], text_offsets)
    text_starts = text_offsets[parent_indices(offsets)]
    return Words(
        words, offsets, boundaries[::2] - text_starts, boundaries[1::2] - text_starts
    )


class Lexicon(NamedTuple):
    """Frequent lowercase words, each with a feature index encoding its language and confidence level."""

    words: pa.Array
    features: np.ndarray


def word_features(words: pa.Array, lexicon: Lexicon) -> Features:
    words = pc.utf8_lower(words.cast(pa.large_string()))
    feature_groups = [character_ngrams(words, NGRAM_ORDERS)]
    for length in AFFIX_LENGTHS:
        for salt, bounds in ((1, (0, length)), (2, (-length, None))):
            hashes, word_idx = character_ngrams(
                pc.utf8_slice_codeunits(words, *bounds), [length]
            )
            feature_groups.append((mix_hashes(hashes + np.uint64(salt)), word_idx))
    feature_groups = [
        ((hashes % HASHED_FEATURES).astype(np.intp), word_idx)
        for hashes, word_idx in feature_groups
    ]
    lexicon_idx = pc.index_in(words, value_set=lexicon.words).fill_null(-1).to_numpy()
    feature_groups.append(
        (
            lexicon.features[lexicon_idx[lexicon_idx >= 0]],
            np.flatnonzero(lexicon_idx >= 0),
        )
    )
    return Features(*map(np.concatenate, zip(*feature_groups)), len(words))


@dataclass
class LanguageModel:
    """A fitted CRF whose size depends only on the number of languages."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def _score_each(self, words: pa.Array) -> pa.Array:
        chunks = (
            words[rows]
            for rows in bounded_ranges(flatten(words)[1], _WORD_BYTES_PER_CALL)
        )
        scores = np.vstack(
            [
                word_features(chunk, self.lexicon).scores(self.weights)
                for chunk in chunks
            ],
            dtype=np.float32,
        )
        return unflatten(
            scores.ravel(), np.arange(len(words) + 1) * len(self.languages)
        )

    @cached_property
    def _word_scores(self) -> MemoizedFunction:
        return MemoizedFunction(self._score_each)

    def label(self, texts: pa.Array) -> pa.Array:
        """Return a `lang, score, spans` struct for each text."""
        words = split_words(texts)
        scores = flatten(self._word_scores(words.spellings), np.float32)[0].reshape(
            -1, len(self.languages)
        )
        marginals, _ = forward_backward(
            scores, words.offsets, self.transitions, count_transitions=False
        )
        text_idx = parent_indices(words.offsets)
        word_counts = np.diff(words.offsets)
        expected_counts = np.stack(
            [np.bincount(text_idx, column, len(texts)) for column in marginals.T],
            axis=1,
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        lang = labels.take(
            np.where(
                word_counts > 0, expected_counts.argmax(axis=1), len(self.languages)
            )
        )
        score = np.minimum(
            expected_counts.max(axis=1) / np.maximum(word_counts, 1), 1.0
        )

        predicted = marginals.argmax(axis=1)
        first_idx = np.flatnonzero(
            np.diff(text_idx, prepend=-1) | np.diff(predicted, prepend=-1)
        )
        last_idx = np.append(first_idx, len(predicted))[1:] - 1
        spans = pa.StructArray.from_arrays(
            [
                labels.take(predicted[first_idx]),
                words.starts[first_idx],
                words.ends[last_idx],
            ],
            ["lang", "start", "end"],
        )
        spans_per_text = pa.ListArray.from_arrays(
            np.searchsorted(first_idx, words.offsets).astype(np.int32), spans
        )
        return pa.StructArray.from_arrays(
            [lang, score, spans_per_text], ["lang", "score", "spans"]
        )


def _build_training_passages(
    sample: DataFrame, passage_words: int, min_steps: int
) -> tuple[DataFrame, list[str]]:
    """Return the sample as `lang, passage` rows in pseudorandom order, along with its sorted languages.

    Passages are oversampled to roughly balance the languages and provide at least `min_steps` batches.
    """
    starts = sequence(lit(1), size("words"), lit(passage_words))
    chunks = transform(
        starts, lambda start: array_join(F.slice("words", start, passage_words), " ")
    )
    passages = sample.select(
        "lang", "draw", posexplode(chunks).alias("place", "passage")
    )
    counts = dict(passages.groupBy("lang").count().collect())
    max_count = max(counts.values())
    min_required = min_steps * _PASSAGES_PER_STEP / len(counts)
    repeats = {
        lang: max(round(max_count / count), ceil(min_required / count))
        for lang, count in counts.items()
    }
    repeat_count = create_map(
        *(lit(value) for entry in repeats.items() for value in entry)
    )[col("lang")]
    oversampled = passages.withColumn("repeat", explode(sequence(lit(1), repeat_count)))
    shuffled = oversampled.orderBy(
        xxhash64("lang", "draw", "place", "repeat"), "lang", "passage"
    )
    return shuffled.select("lang", "passage"), sorted(counts)


def _iter_training_batches(
    passages: DataFrame, languages: list[str], lexicon: Lexicon
) -> Iterator[tuple[Features, np.ndarray, np.ndarray]]:
    """Yield batches of sequences built from consecutive passages, fetching one partition at a time."""
    rows = passages.toLocalIterator()
    while batch := list(islice(rows, _PASSAGES_PER_STEP)):
        word_lists = [row.passage.split(" ") for row in batch]
        lengths = list(map(len, word_lists))
        features = word_features(
            pa.array([word for words in word_lists for word in words]), lexicon
        )
        offsets = np.append(
            lengths_to_offsets(lengths)[:-1:_PASSAGES_PER_SEQUENCE], features.size
        )
        yield features, offsets, np.repeat(
            [languages.index(row.lang) for row in batch], lengths
        )


def _build_lexicon(sample: DataFrame, languages: list[str]) -> Lexicon:
    word_counts = (
        sample.select("lang", explode("words").alias("word"))
        .groupBy("word", "lang")
        .count()
    )
    entries = (
        word_counts.groupBy("word")
        .agg(F.sum("count").alias("total"), F.max(struct("count", "lang")).alias("top"))
        .filter(f"total >= {_LEXICON_MIN_COUNT}")
        .orderBy(desc("total"), "word")
        .limit(_LEXICON_WORDS)
        .selectExpr(
            "word",
            "top.lang",
            "int(top.count > 0.7 * total) + int(top.count > 0.95 * total)",
        )
        .collect()
    )
    features = [
        HASHED_FEATURES + languages.index(lang) * _LEXICON_GRADES + grade
        for _, lang, grade in entries
    ]
    return Lexicon(
        pa.array([word for word, _, _ in entries], pa.large_string()),
        np.array(features, np.intp),
    )


def _has_letter(text: str) -> Column:
    return col(text).rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame,
    per_language: int = 500,
    seed: int = 0,
    text: str = "text",
    lang: str = "lang",
    passage_words: int = 48,
    min_steps: int = 120,
) -> LanguageModel | None:
    """Fit the CRF on about `per_language` distinct texts per language.

    Sampled texts are split into passages of up to `passage_words` words. Training uses every passage, 48 per
    step, so the step count grows with the sample size. Small samples are repeated to reach `min_steps`.

    Sampling depends on text content, not on row order or partitioning. Rows with a null language or no
    letters are ignored. Returns None if no rows remain.
    """
    if passage_words < 1 or min_steps < 1:
        raise ValueError("passage_words and min_steps must be positive")
    labelled = docs.select(col(lang).alias("lang"), sanitize_text(text).alias("text"))
    labelled = labelled.filter(col("lang").isNotNull() & _has_letter("text"))
    labelled = labelled.withColumn(
        "draw", pmod(xxhash64("text", lit(seed)), 1 << 52) / (1 << 52)
    )
    counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")
    if not counts:
        return None
    fractions = create_map(
        *(
            lit(value)
            for language, count in counts
            for value in (language, per_language / count)
        )
    )
    words = regexp_extract_all(lower("text"), lit(r"\p{L}[\p{L}\p{M}]{0,255}"), 0)

    with scratch_scope(docs.sparkSession):
        sampled_docs = (
            labelled.withColumn("turn", col("draw") / fractions[col("lang")])
            .filter("turn < 1")
            .distinct()
        )
        sample = materialize(sampled_docs.select("lang", "draw", words.alias("words")))
        passages, languages = _build_training_passages(sample, passage_words, min_steps)
        lexicon = _build_lexicon(sample, languages)
        num_features = HASHED_FEATURES + len(languages) * _LEXICON_GRADES
        crf_params = fit_crf(
            _iter_training_batches(passages, languages, lexicon),
            len(languages),
            num_features,
        )
    return LanguageModel(languages, lexicon, *crf_params)


def identify_language(
    docs: DataFrame,
    model: LanguageModel | None,
    text: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add a `lang, score, spans` struct computed over each full text, without a shuffle.

    `lang` is the language with the highest expected word count, with ties going to the first in model order.
    `score` is its expected fraction of the words. `spans` are runs of words with the same predicted language,
    as end-exclusive code point ranges. Null texts and texts with no letters get `und` and a score of 0,
    as do all texts when `model` is None. Rows are labelled independently.
    """
    if model is None:
        return docs.withColumn(
            output, struct(lit(UNDETERMINED), lit(0.0), array()).cast(_RESULT)
        )
    max_bytes = _SLICE_BYTES_BY_LANGUAGES // max(len(model.languages), 4)
    labels = map_slices(
        sanitize_text(text), broadcast_function(model.label), _RESULT, max_bytes
    )
    return docs.withColumn(output, labels)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel | None,
    min_score: float = 0.5,
    languages: list[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose detected language scores at least `min_score` and is in `languages`, if given.

    Texts with no letters, including null and empty texts, are dropped. When `model` is None, all other
    rows are kept unless `languages` is specified.
    """
    if model is None and languages is None:
        return docs.filter(_has_letter(text))
    labelled = identify_language(
        docs.select(col(text).alias("text"), struct("*").alias("row")), model
    )
    lang = col("language.lang")
    is_allowed = lang != UNDETERMINED if languages is None else lang.isin(languages)
    return labelled.filter(is_allowed & (col("language.score") >= min_score)).select(
        "row.*"
    )
