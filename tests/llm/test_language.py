"""Tests for CRF inference against brute-force enumeration, and for language identification on held-out data."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import lit

from mentionlake.llm.crf import forward_backward
from mentionlake.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
    split_words,
    word_features,
)
from mentionlake.llm.queries import document_languages, read_table
from tests.compare import read_rows, sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows


@pytest.fixture(scope="module")
def model(spark, samples):
    return fit_language_model(
        read_table(spark, samples, "documents").filter("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def passages(samples) -> dict[str, str]:
    """Return a 40-word held-out passage for each language."""
    held_out_rows = [
        row
        for row in read_rows(samples, "documents")
        if row["doc_id"] % 2 and row["n_chars"] > 3000
    ]
    return {
        row["lang"]: " ".join(regex.findall(r"\p{L}+", row["text"])[100:140])
        for row in held_out_rows
    }


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 3, 3, 4, 9, 11])
    scores = rng.normal(size=(11, 3)) * 2
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in zip(offsets, offsets[1:]):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        weights = np.exp(
            scores[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, offsets, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_words_are_runs_of_letters_and_marks():
    texts = ["ends in a word", "begins with one", *EDGE_CASE_TEXTS[1:]]
    words = split_words(pa.array(texts))
    expected = [
        list(regex.finditer(r"\p{M}*\p{L}[\p{L}\p{M}]*", text)) for text in texts
    ]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert list(zip(words.spellings.to_pylist(), words.starts, words.ends)) == [
        (match[0].encode(), *match.span()) for matches in expected for match in matches
    ]


def test_detects_language_span_boundaries(spark, model, passages):
    languages = ["de", "en", "fr", "es", "en"]
    text = " ".join(passages[lang] for lang in languages)
    (row,) = identify_language(documents(spark, [(1, text)]), model).collect()
    assert [span.lang for span in row.language.spans] == languages
    expected_ends = np.cumsum([len(passages[lang]) + 1 for lang in languages]) - 1
    assert np.abs([span.end for span in row.language.spans] - expected_ends).max() < 25
    assert (row.language.lang, row.language.score) == (
        "en",
        pytest.approx(0.4, abs=0.03),
    )
    assert np.all(model.transitions.argmax(axis=1) == np.arange(4))


def test_language_is_undetermined_only_for_texts_without_letters(spark, model):
    rows = identify_language(
        documents(spark, edge_case_rows(), partitions=14), model
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.language.lang in model.languages and 0.25 <= row.language.score <= 1
            )
        else:
            assert tuple(row.language) == ("und", 0.0, [])


def test_filter_keeps_only_texts_with_dominant_language(spark, model, passages):
    texts = [passages["en"], passages["fr"], " ".join(passages.values()), "123", None]
    docs = documents(spark, enumerate(texts))
    assert filter_by_language(docs, model).columns == docs.columns
    assert sorted_tuples(filter_by_language(docs, model), "doc_id") == [(0,), (1,)]
    assert sorted_tuples(
        filter_by_language(docs, model, languages=["fr"]), "doc_id"
    ) == [(1,)]


def test_model_is_independent_of_partitioning_and_duplicate_rows(spark, samples):
    docs = read_table(spark, samples, "documents")
    first, second = (
        fit_language_model(df, per_language=30)
        for df in (docs, docs.union(docs).repartition(5))
    )
    assert np.array_equal(first.weights, second.weights)


@pytest.mark.parametrize("options", [{}, {"passage_words": 7, "min_steps": 1}])
def test_training_covers_every_word_of_sampled_texts(spark, options):
    # Each word is a unique letter, so its features have nonzero weights only if it was seen in training.
    words = [chr(0x4E00 + n) for n in range(1200)]
    rows = [(" ".join(words[n::6]), f"lang{n % 3}") for n in range(6)]
    model = fit_language_model(
        spark.createDataFrame(rows, "text string, lang string"), **options
    )
    assert (
        model.weights[:, word_features(pa.array(words), model.lexicon).feature]
        .any(axis=0)
        .all()
    )


@pytest.mark.parametrize(
    "rows, lang, expected",
    [
        ([], "xx", set()),
        (edge_case_rows(9), None, {"und"}),
        (edge_case_rows(9), "xx", {"und", "xx"}),
    ],
)
def test_handles_few_or_no_labels(spark, rows, lang, expected):
    docs = documents(spark, rows).withColumn("lang", lit(lang).cast("string"))
    predictions = identify_language(docs, fit_language_model(docs)).collect()
    assert {row.language.lang for row in predictions} == expected


def test_query_accuracy_on_held_out_documents(spark, samples):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(samples, "documents")
    }
    rows = document_languages(spark, samples).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 3 == 1 for n in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
