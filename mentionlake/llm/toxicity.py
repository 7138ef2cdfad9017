"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and Bigrams" (ACL 2012). Counts are not normalized by text length, so one
insult has the same weight in a short text and a long one. Term frequencies are capped at a few occurrences,
which distinguishes sustained abuse from a chance match without letting one repeated word dominate. Only
n-grams whose counts differ significantly between the classes are selected as features; otherwise the
accumulated noise in a long text would outweigh the signal.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from mentionlake.llm.arrays import (
    MemoizedFunction,
    bounded_slices,
    flatten,
    map_parts,
    lengths_to_offsets,
    unflatten,
)
from mentionlake.llm.columns import map_slices, broadcast_function, sanitize_text
from mentionlake.llm.ngrams import pad_with_spaces, character_ngrams
from mentionlake.scratch import materialize, materialize_and_measure, scratch_scope

NGRAM_ORDERS = range(3, 9)

# Maximum number of times an n-gram is counted in one text.
MAX_TERM_FREQUENCY = 3

# Minimum G statistic to select an n-gram as a feature. It must also occur in multiple examples.
MIN_EVIDENCE = 18.0

_STRIP_CHARACTERS = string.punctuation + string.whitespace
_COUNT_SLICE_BYTES = 384 << 10
_EXAMPLES_PER_TASK = 2500


def _group_by_word(
    values: np.ndarray, word_indices: np.ndarray, num_words: int
) -> pa.Array:
    return unflatten(
        values[np.argsort(word_indices, kind="stable")],
        lengths_to_offsets(np.bincount(word_indices, minlength=num_words)),
    )


def _ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.cast(pa.large_string())), _STRIP_CHARACTERS
    )
    return character_ngrams(pad_with_spaces(normalized), NGRAM_ORDERS)


def _capped_features_per_text(
    texts: pa.Array, featurize_words: MemoizedFunction, dtype: type
) -> list[np.ndarray]:
    """Return each text's word features, keeping at most `MAX_TERM_FREQUENCY` occurrences of each."""
    data, offsets = flatten(texts)
    values, bounds = flatten(
        map_parts(data, offsets, data <= ord(" "), featurize_words), dtype
    )
    sorted_features = map(np.sort, np.split(values, bounds[1:-1]))
    cap = MAX_TERM_FREQUENCY
    return [
        np.concatenate([ids[:cap], ids[cap:][ids[cap:] != ids[:-cap]]])
        for ids in sorted_features
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of each n-gram in the `toxic` and `clean` examples."""
    featurize_words = MemoizedFunction(
        lambda words: _group_by_word(*_ngrams(words), len(words)), most_bytes=0
    )
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for row_slice in bounded_slices(texts, _COUNT_SLICE_BYTES):
                hashes = np.concatenate(
                    _capped_features_per_text(
                        texts[row_slice], featurize_words, np.int64
                    )
                )
                ngram, count = np.unique(hashes, return_counts=True)
                yield pa.record_batch(
                    {
                        "ngram": ngram,
                        "toxic": count * label,
                        "clean": count * (1 - label),
                    }
                )


@dataclass
class ToxicityModel:
    """A fitted model: the sorted hashes of the selected n-grams and their log-odds weights."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    def _features_of_each(self, words: pa.Array) -> pa.Array:
        hashes, word_indices = _ngrams(words)
        feature_ids = (
            pc.index_in(hashes.view(np.int64), value_set=pa.array(self.ngrams))
            .fill_null(-1)
            .to_numpy()
        )
        return _group_by_word(
            feature_ids[feature_ids >= 0], word_indices[feature_ids >= 0], len(words)
        )

    @cached_property
    def _word_features(self) -> MemoizedFunction:
        return MemoizedFunction(self._features_of_each)

    def features(self, texts: pa.Array) -> list[np.ndarray]:
        return _capped_features_per_text(texts, self._word_features, np.int32)

    def score(self, texts: pa.Array) -> pa.Array:
        log_odds = self.bias + np.array(
            [self.weights[feature_ids].sum() for feature_ids in self.features(texts)]
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def _log_count_ratios(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative n-grams and their toxic-to-clean log-count ratios."""
    partial_counts = examples.mapInArrow(
        _count_ngrams, "ngram bigint, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("ngram").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    totals = expr("(zeroifnull(sum(toxic)) + 1, zeroifnull(sum(clean)) + 1)")
    counts, (toxic_total, clean_total) = materialize_and_measure(counts, totals)
    g_statistic = " + ".join(
        f"2 * zeroifnull({name} * ln({name} / ((toxic + clean) * {total / (toxic_total + clean_total)}D)))"
        for name, total in (("toxic", toxic_total), ("clean", clean_total))
    )
    selected = (
        counts.withColumn("evidence", expr(g_statistic))
        .filter(f"evidence >= {MIN_EVIDENCE} AND toxic + clean > {MAX_TERM_FREQUENCY}")
        .orderBy(desc("evidence"), "ngram")
        .limit(max_features)
        .selectExpr(
            "ngram",
            f"ln((toxic + 1) / (clean + 1) * {clean_total / toxic_total}D) AS ratio",
        )
        .toArrow()
        .sort_by("ngram")
    )
    return selected["ngram"].to_numpy(), selected["ratio"].to_numpy()


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_features: int = 20_000,
    penalty: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on the full texts of at most `max_examples` labelled ids, sampled by hash.

    Null ids and labels are ignored. Each id yields one example, which uses its minimum text and is toxic if
    any of its labels is positive. If no n-gram is discriminative (e.g. a single class or no examples), the
    model predicts the fraction of toxic examples for every text.
    """
    is_toxic = F.max(col(label_column).cast("int") > 0).cast("int").alias("label")
    labels_by_id = (
        labels.select(id_column, label_column)
        .dropna()
        .groupBy(col(id_column).alias("id"))
        .agg(is_toxic)
    )
    sample = broadcast(labels_by_id.orderBy(xxhash64("id")).limit(max_examples))
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    examples = (
        texts.join(sample, "id")
        .groupBy("id", "label")
        .agg(F.min(sanitize_text("text")).alias("text"))
    )

    with scratch_scope(docs.sparkSession):
        examples, (num_examples, toxic_rate) = materialize_and_measure(
            examples, expr("(count(*), avg(label))")
        )
        ngrams, ratios = _log_count_ratios(examples, max_features)
        if toxic_rate in (None, 0, 1) or not len(ngrams):
            toxic_rate = min(max(toxic_rate or 0, 1e-9), 1 - 1e-9)
            return ToxicityModel(
                ngrams[:0], ratios[:0], math.log(toxic_rate / (1 - toxic_rate))
            )

        feature_ids = map_slices(
            col("text"),
            broadcast_function(ToxicityModel(ngrams, ratios, 0).features),
            "array<int>",
        )
        train_df = examples.select(
            "label", feature_ids.cast("array<string>").alias("present")
        )
        vocabulary = list(map(str, range(len(ngrams))))
        train_df = CountVectorizerModel.from_vocabulary(
            vocabulary, "present", "counts"
        ).transform(train_df)
        train_df = ElementwiseProduct(
            scalingVec=ratios, inputCol="counts", outputCol="features"
        ).transform(train_df)
        train_df = materialize(train_df.select("label", "features")).coalesce(
            math.ceil(num_examples / _EXAMPLES_PER_TASK)
        )
        lr_model = LogisticRegression(
            regParam=penalty / num_examples, standardization=False, tol=1e-5
        ).fit(train_df)
    return ToxicityModel(
        ngrams, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add the probability that each full text is toxic, without a shuffle.

    The score depends only on the text. Null or empty texts score the same as texts with no matching n-grams.
    """
    return docs.withColumn(
        output,
        map_slices(
            sanitize_text(text_column), broadcast_function(model.score), "double"
        ),
    )
