"""Tests for constraints, column defaults and URL deduplication. The invalid rows are synthetic."""

import json

from mentionlake.operators.constraints import VIOLATIONS, conform_batches, validate_rows
from mentionlake.operators.dedup import (
    drop_known_urls,
    deduplicate_by_url,
    get_new_mentions,
)
from mentionlake.schemas import SOCIAL_MENTIONS, SOCIAL_STAGING, STAGED_KEY
from tests import build
from tests.build import NOON
from tests.compare import sorted_tuples


def validated(spark, *row_overrides):
    rows = (
        {"page_id": 1, "item_pos": n, "fetch_date": NOON, "post_id": "", **overrides}
        for n, overrides in enumerate(row_overrides)
    )
    staged_df = build.make_df(spark, SOCIAL_STAGING.ddl, rows)
    return validate_rows(staged_df, SOCIAL_MENTIONS, build.catalog(spark))


def test_accepts_boundary_values_and_truncates_only_excess_spaces(spark):
    accepted_df, rejected_df = validated(
        spark,
        {"subreddit": "🚀" * 50, "score": 2**31 - 1},
        {"subreddit": "r" * 48 + " " * 9, "score": -(2**31), "crypto_id": 2},
    )
    assert rejected_df.isEmpty()
    assert dict(accepted_df.dtypes)["score"] == "int"
    assert sorted_tuples(accepted_df, "item_pos", "subreddit") == [
        (0, "🚀" * 50),
        (1, "r" * 48 + "  "),
    ]


def test_reports_all_constraint_violations(spark):
    accepted_df, rejected_df = validated(
        spark,
        {"post_id": None},
        {"subreddit": "r" * 50 + "\t"},
        {"comment_count": 2**31},
        {"crypto_id": 3},
        {"fetch_date": None, "url": "u" * 256, "score": -(2**31) - 1, "crypto_id": -1},
    )
    assert accepted_df.isEmpty()
    rejected_rows = sorted_tuples(rejected_df, "item_pos", "problem", "record")
    assert [problem for _, problem, _ in rejected_rows] == [
        *VIOLATIONS,
        ",".join(VIOLATIONS),
    ]
    assert json.loads(rejected_rows[2][2])["comment_count"] == 2**31


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark):
    batches = [
        build.make_df(spark, "post_id string", [("omitted",)]),
        build.make_df(
            spark, "post_id string, score int, is_post boolean", [("supplied",)]
        ),
    ]
    conformed_df = conform_batches(batches, SOCIAL_MENTIONS, NOON)
    assert sorted_tuples(
        conformed_df,
        "post_id",
        "score",
        "comment_count",
        "is_post",
        "created_at",
        "url",
    ) == [
        ("omitted", 0, 0, True, NOON, None),
        ("supplied", None, 0, None, NOON, None),
    ]


def test_deduplication_matches_urls_exactly_and_keeps_null_urls(spark):
    urls = [
        (2, "a"),
        (1, "a"),
        (3, "A"),
        (4, "a "),
        (5, None),
        (6, None),
        (6, None),
        (7, "old"),
    ]
    batch_df = build.make_df(spark, "page_id int, url string", urls).selectExpr(
        "*", "0 AS item_pos"
    )
    existing_df = build.social(spark, {"url": "old"}, {"url": "old"}, {"url": None})

    def collect_page_ids(df):
        return [page_id for (page_id,) in sorted_tuples(df, "page_id")]

    assert collect_page_ids(deduplicate_by_url(batch_df, STAGED_KEY)) == [
        1,
        3,
        4,
        5,
        6,
        7,
    ]
    assert collect_page_ids(drop_known_urls(batch_df, existing_df, STAGED_KEY)) == [
        1,
        2,
        3,
        4,
        5,
        6,
        6,
    ]
    assert collect_page_ids(get_new_mentions(batch_df, existing_df, STAGED_KEY)) == [
        1,
        3,
        4,
        5,
        6,
    ]
