"""Tests for secret scanning against reference regex and entropy implementations.

All credentials in this file are fake test data.
"""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from mentionlake.llm.queries import secret_findings
from mentionlake.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import documents, edge_case_rows

RANDOM_KEY = "q8Zr2LmX0vTb7KpW4nYc9HsD"
HEX_KEY = "9f86d081884c7d659a2feaa0c55ad015"
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def reference_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (regex, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts, **scan_options) -> list[list[tuple]]:
    rows = (
        scan_secrets(documents(spark, enumerate(texts)), **scan_options)
        .select("doc_id", "secrets")
        .collect()
    )
    return [list(map(tuple, spans)) for _, spans in sorted(rows)]


def random_texts() -> list[str]:
    rng = random.Random(4)
    parts = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        ": ",
        '"',
        "AKIA",
        "ABCD1234",
        HEX_KEY,
        HEX_KEY[:17],
    ]
    parts += [" ", "\n", "é", "🙂", "﻿", "short", RANDOM_KEY, "secret=", "token="]
    return ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)]


def test_known_pattern_spans_match_reference_regexes(spark):
    texts = [
        *random_texts(),
        *(text for _, text in edge_case_rows()),
        f"é {HEX_KEY} " * 5000,
    ]
    for text, spans in zip(texts, scan(spark, texts), strict=True):
        assert [
            span for span in spans if span[0] in REFERENCE_RULES
        ] == reference_spans(text), text


def test_whole_match_spans_match_reference_regexes(spark):
    texts = [*random_texts(), *(text for _, text in edge_case_rows())]
    for text, spans in zip(texts, scan(spark, texts, whole_matches=True), strict=True):
        assert [
            span for span in spans if span[0] in REFERENCE_RULES
        ] == reference_spans(text, whole_matches=True), text


@pytest.mark.parametrize("characters", CHARACTER_CLASSES)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng, size = random.Random(5), characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[: n % 64 + 1], k=size + n % 37))
        for n in range(150)
    ]
    entropy_df = documents(spark, enumerate(texts)).select(
        "text", max_window_entropy(col("text"), characters)
    )
    for text, entropy in entropy_df.collect():
        window_counts = [
            Counter(text[n : n + size]).values() for n in range(len(text) - size + 1)
        ]
        expected = max(
            -sum(c / size * math.log2(c / size) for c in counts)
            for counts in window_counts
        )
        assert entropy == pytest.approx(expected, abs=1e-8)


def test_detects_high_entropy_window_in_low_entropy_candidate(spark):
    padded = "A" * 200 + RANDOM_KEY + "A" * 200
    assert scan(spark, [f"🙂 {RANDOM_KEY}.", padded, HEX_KEY.upper()[:30]]) == [
        [("entropy_base64", 2, 26)],
        [("entropy_base64", 0, 424)],
        [("entropy_hex", 0, 30)],
    ]


@pytest.mark.parametrize("length", [20, 32])
@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + string.digits,
    ],
)
def test_keys_from_small_alphabets_are_detected_once(spark, alphabet, length):
    rng = random.Random(6)
    findings = scan(
        spark, ["".join(rng.choices(alphabet, k=length)) for _ in range(500)]
    )
    assert sum(
        [span[1:] for span in spans] == [(0, length)] for spans in findings
    ) >= 0.93 * len(findings)


def test_allowlist_suppresses_entropy_candidates_but_not_known_patterns(spark):
    false_positives = [
        "docs/TheQuickBrownFoxJumps-2024",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert all(scan(spark, false_positives, allow=()))
    assert not any(scan(spark, false_positives))
    assert scan(spark, [f"token: {RANDOM_KEY}"], allow=["^q8Z"]) == [
        [("assign", 7, 31)]
    ]


def test_redaction_masks_exactly_the_detected_spans(spark):
    docs_df = documents(spark, [*edge_case_rows(), *enumerate(random_texts())])
    scanned_df = scan_secrets(docs_df).withColumn("original", col("text"))
    redacted_df = redact_secrets(scanned_df, mask="§")
    assert redacted_df.columns == scanned_df.columns
    for row in redacted_df.collect():
        if not row.secrets:
            assert row.text == row.original
            continue
        masked_offsets = {
            offset for _, start, end in row.secrets for offset in range(start, end)
        }
        expected = "".join(
            "§" if n in masked_offsets else char for n, char in enumerate(row.original)
        )
        assert re.sub("§+", "§", row.text) == re.sub("§+", "§", expected)


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []) == []


def test_assignment_span_includes_keyword_but_only_value_is_masked(spark, tmp_path):
    texts = ['🙂 Password = "hunter22"', f"token: {HEX_KEY}", "api_key=1234567"]
    docs_df = documents(spark, enumerate(texts))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(secret_findings(spark, str(tmp_path)).collect())
    pattern_spans = ["assign:2:22", "assign:0:39,hex:7:39", ""]
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in pattern_spans
    ]
    assert [row.spans for row in rows] == [
        "assign:2:22",
        "assign:0:39,hex:7:39,entropy_hex:7:39",
        "",
    ]
    assert [(row.n_assign, row.n_access, row.n_hex) for row in rows] == [
        (1, 0, 0),
        (1, 0, 1),
        (0, 0, 0),
    ]
    masked = [row.text for row in sorted(redact_secrets(docs_df).collect())]
    assert masked == ['🙂 Password = "[SECRET]"', "token: [SECRET]", "api_key=1234567"]


def test_query_hashes_known_pattern_spans_without_python_udfs_or_shuffle(
    spark, samples, sample_texts, capsys
):
    findings_df = secret_findings(spark, samples)
    findings_df.explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count("makeValid") == 1
    )
    rows = findings_df.collect()
    assert len(rows) == len(sample_texts) and any(row.n_assign for row in rows)
    for row in rows:
        spans = reference_spans(sample_texts[row.doc_id], whole_matches=True)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            sum(s[0] == k for s in spans) for k in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(serialized_spans)
