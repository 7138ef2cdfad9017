"""Tests for line deduplication, checked against a brute-force scan of every run of consecutive lines."""

import random

import pytest

from mentionlake.llm.line_dedup import remove_repeated_lines, winnow
from mentionlake.llm.queries import deduplicated_lines
from tests.compare import sorted_tuples
from tests.llm.corpus import documents


def non_blank_lines(text: str) -> list[bytes]:
    return [line.strip() for line in text.encode().split(b"\n") if line.strip()]


def reference_line_dedup(
    texts: dict[int, str], min_lines: int, min_words: int
) -> dict[int, list[bytes]]:
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicate_indices = non_blank_lines(text), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or len(b" ".join(run).split()) >= min_words
                ):
                    duplicate_indices.update(range(start, end))
                seen.add(run)
        result[doc_id] = [
            line for n, line in enumerate(lines) if n not in duplicate_indices
        ]
    return result


def test_winnowing_covers_every_window_with_few_lines():
    selected = [
        line for _, line, *_ in winnow("\n".join(map(str, range(1000))).encode(), 9, 50)
    ]
    assert all(b - a <= 9 for a, b in zip([-1, *selected], [*selected, 1000]))
    assert len(selected) < 250


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(30_000)))
    docs = documents(
        spark,
        [
            (1, "a\nb\nc"),
            (1, "a\nb\nc"),
            (1, "same id"),
            (2, "mine\n\n a\r\n\nb \nc\n\nmine too\n"),
            (3, "a\nb\nnot c"),
            (4, None),
            (5, ""),
            (6, " \n\n\n\n"),
            (7, "z\nz\nz\nz\nz"),
            (8, long_text),
            (9, f"{long_text}\nthe end"),
            (None, "\na\nb\nc"),
        ],
    )
    result = remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "lines_removed"]
    assert sorted_tuples(result, "doc_id", "text", "lines_removed") == [
        (None, "", 3),
        (1, "a\nb\nc", 0),
        (1, "a\nb\nc", 0),
        (1, "same id", 0),
        (2, "mine\n\nmine too\n", 3),
        (3, "a\nb\nnot c", 0),
        (4, None, 0),
        (5, "", 0),
        (6, " \n\n\n\n", 0),
        (7, "z", 4),
        (8, long_text, 0),
        (9, "the end", 30_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, samples, sample_texts):
    result = {
        row.doc_id: non_blank_lines(row.text)
        for row in deduplicated_lines(spark, samples).collect()
    }
    assert result == reference_line_dedup(sample_texts, 1, 1)
