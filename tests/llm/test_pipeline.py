"""Tests for the corpus pipeline: every stage is applied, and clean documents pass through unchanged."""

from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.compare import sorted_tuples
from tests.llm.corpus import documents, edge_case_rows, random_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_pipeline_on_rows(spark, data_dir, rows) -> dict[int, list[int]]:
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, str(data_dir)).orderBy("start").collect():
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    return ids_by_doc


def test_pipeline_applies_every_stage(spark, tmp_path, word_tokenizer):
    passage = random_text(60, 1)
    unique_line = random_text(20, 2)
    greek_text = random_text(30, 3, "αβγδεζηθ")
    # The password is a dummy value.
    texts = {
        1: passage,
        2: passage,
        3: f"{unique_line}\n{passage}",
        4: f"{passage} more",
        5: "my password: hunter2hunter2",
    }
    texts |= {6: None, 7: "", 8: "1234 ?!", None: "no id", 10: random_text(30_000, 4)}
    rows = [(doc_id, text, "aa", None, None) for doc_id, text in texts.items()] + [
        (9, greek_text, "bb", "s", 0)
    ] * 2
    expected = {
        1: passage,
        3: unique_line,
        5: "my password: [SECRET]",
        9: greek_text,
        10: texts[10],
        None: "no id",
    }
    assert run_pipeline_on_rows(spark, tmp_path, rows) == {
        doc_id: [*word_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in expected.items()
    }


def test_rewriting_stages_preserve_schema_and_recompute_n_chars(spark):
    # The token is a dummy value.
    docs = documents(
        spark, [(1, "a\nb\nc"), (2, "a\nb\nc\ntoken=0123456789"), (3, None), (4, "")]
    )
    docs = docs.selectExpr("*", "7 AS lines_removed", "0L AS n_chars")
    result = corpus_pipeline.mask_secrets(
        spark, corpus_pipeline.deduplicate_lines(spark, docs, ""), ""
    )
    assert result.dtypes == docs.dtypes
    assert sorted_tuples(result, "text", "n_chars", "lines_removed") == [
        (None, None, 7),
        ("", 0, 7),
        ("a\nb\nc", 5, 7),
        ("token=[SECRET]", 14, 7),
    ]


def test_removes_single_duplicate_lines_and_drops_emptied_documents(spark):
    docs = documents(
        spark, [(1, "first\nfooter"), (2, "second\nfooter"), (3, "second\nfirst")]
    )
    result = corpus_pipeline.deduplicate_lines(spark, docs, "")
    assert sorted_tuples(result, "doc_id", "text") == [
        (1, "first\nfooter"),
        (2, "second"),
    ]


def unlabelled_documents(spark, rows):
    return documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars"
    )


@pytest.mark.parametrize(
    "stage, lost, rewritten",
    [
        (corpus_pipeline.filter_languages, [0, 1, 2, 4], []),
        (corpus_pipeline.deduplicate_lines, [], []),
        (corpus_pipeline.deduplicate_documents, [3, 5], []),
        # Row 9 is masked because its long runs of "a" and "b" are valid hex strings.
        (corpus_pipeline.mask_secrets, [9], [(9, "[SECRET] [SECRET]" + "!" * 700)]),
    ],
)
def test_cleaning_stages_handle_unlabelled_edge_case_rows(
    spark, stage, lost, rewritten
):
    rows = edge_case_rows()
    docs = unlabelled_documents(spark, rows)
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert Counter(sorted_tuples(result, "doc_id", "text")) == Counter(
        rows + rewritten
    ) - Counter(rows[n] for n in lost)


def test_packing_preserves_token_counts_of_edge_case_rows(spark, word_tokenizer):
    expected, actual = Counter(), Counter()
    for doc_id, text in edge_case_rows():
        expected[doc_id] += (
            len(word_tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    for piece in corpus_pipeline.pack(
        spark, unlabelled_documents(spark, edge_case_rows()), ""
    ).collect():
        actual[piece.doc_id] += piece.length
    assert actual == expected


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, []) == {}
