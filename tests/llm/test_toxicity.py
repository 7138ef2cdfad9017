"""Tests for the toxicity classifier, evaluated on held-out data. The insults are invented words."""

import zlib

import numpy as np
import pytest

from mentionlake.llm.queries import toxicity_scores
from mentionlake.llm.toxicity import (
    MAX_TERM_FREQUENCY,
    fit_toxicity_model,
    score_toxicity,
)
from tests.compare import read_rows
from tests.llm.corpus import documents, edge_case_rows, random_text

INSULTS = ["zwyxjakk", "qvozzyk"]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int").selectExpr(
        "*", "1 AS label", "2 AS id"
    )


def scores(spark, model, texts) -> list[float]:
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [row.toxicity for row in scored_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    examples = {
        n: f"{random_text(40, n)} {INSULTS[n % 2] if n % 5 == 0 else ''}"
        for n in range(100, 400)
    }
    label_rows = [
        *((n, int(n % 5 == 0)) for n in examples),
        (100, 0),
        (0, 0),
        (1, 1),
        (3, 0),
        (4, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        documents(spark, [*examples.items(), *edge_case_rows(99)]),
        labels(spark, label_rows),
    )


def test_detects_insults_with_spelling_variants_and_at_end_of_long_text(spark, model):
    long_text = random_text(100_000, 1)
    toxic_scores = scores(
        spark, model, ["you ZWYXJAKK!", "such qvozzyks", f"{long_text} qvozzyk"]
    )
    assert (
        min(toxic_scores)
        > 0.8
        > 0.1
        > max(scores(spark, model, ["have a nice day", long_text]))
    )


def test_score_increases_until_term_frequency_cap(spark, model):
    once, twice, at_cap, above_cap = scores(
        spark, model, ["qvoz " * n for n in (1, 2, MAX_TERM_FREQUENCY, 500)]
    )
    assert once < twice < at_cap == above_cap


def test_term_unique_to_one_toxic_document_does_not_affect_score(spark):
    examples = [
        (0, "all alike " + "zwyxjakk " * 500),
        *((n, "all alike") for n in range(1, 400)),
    ]
    model = fit_toxicity_model(
        documents(spark, examples),
        labels(spark, ((n, int(n == 0)) for n, _ in examples)),
    )
    assert scores(spark, model, ["zwyxjakk"]) == scores(spark, model, [""])


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = score_toxicity(
        documents(spark, edge_case_rows(), partitions=14), model
    ).collect()
    score_by_text = {row.text: row.toxicity for row in rows}
    assert (
        len(rows) == len(edge_case_rows()) and score_by_text[None] == score_by_text[""]
    )
    assert all(0 < row.toxicity == score_by_text[row.text] < 0.3 for row in rows)


@pytest.mark.parametrize(
    "known, share", [([], 0), ([(1, 1)], 1), ([(1, 1), (2, 0), (3, 0), (4, 0)], 0.25)]
)
def test_score_falls_back_to_class_prior_without_informative_ngrams(
    spark, known, share
):
    model = fit_toxicity_model(
        documents(spark, [(n, "all alike") for n, _ in known]), labels(spark, known)
    )
    assert scores(spark, model, [None, "anything"]) == pytest.approx(
        [share, share], abs=1e-6
    )
    assert scores(spark, model, []) == []


@pytest.mark.parametrize("size, least_f1", [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_query_exceeds_min_f1_on_held_out_documents(spark, data_root, size, least_f1):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(data_root / size, "labels")
    }
    rows = toxicity_scores(spark, str(data_root / size)).collect()
    assert len(rows) == len(read_rows(data_root / size, "documents"))
    for row in rows:
        assert (row.held_out, row.predicted) == (
            zlib.crc32(b"%d" % row.doc_id) % 4 == 2,
            row.score >= 0.3,
        )
    y_pred, y_true = np.array(
        [
            (r.predicted, true_labels[r.doc_id])
            for r in rows
            if r.held_out and r.doc_id in true_labels
        ]
    ).T
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) > least_f1
