"""Tests for message decoding, tagging and flattening. The malformed payloads are synthetic."""

import json
from datetime import datetime

import pytest

from mentionlake import feeds, schemas
from mentionlake.operators.decoding import decode_messages, tag_responses
from mentionlake.operators.flatten import flatten_feed, normalize_feed
from mentionlake.queries.crawl import crawl_publish
from tests import build
from tests.build import article, article_page, message, post, post_page
from tests.compare import read_rows, sorted_tuples

PATHS = feeds.item_paths(feeds.BUILT_IN_FEEDS)


def test_invalid_messages_get_matching_error_status(spark):
    cases = [
        (None, "null_value"),
        (b"\xff\xfe{}", "bad_utf8"),
        (b"", "blank"),
        (" \n\t ".encode(), "blank"),
        (b"{", "bad_json"),
        (b"{'a': 1}", "bad_json"),
        (b"<html>", "bad_json"),
        (b"null", "not_object"),
        (b"[]", "not_object"),
        (b'"{}"', "not_object"),
    ]
    messages_df = build.messages(
        spark, *(message(n, value) for n, (value, _) in enumerate(cases))
    )
    decoded = sorted_tuples(
        decode_messages(messages_df, PATHS), "msg_offset", "status", "item_count"
    )
    assert decoded == [(n, status, None) for n, (_, status) in enumerate(cases)]


def test_routes_by_exact_topic_and_deduplicates_redeliveries(spark):
    messages_df = build.messages(
        spark,
        message(1, article_page("a", None)),
        message(1, article_page("a", None)),
        message(2, article_page("a"), "nytimes"),
        message(3, article_page("a"), "Reddit"),
        message(4, {"response": {"docs": {"not": "an array"}}}),
        message(5, b"{", "Other"),
    )
    assert sorted_tuples(
        decode_messages(messages_df, PATHS), "msg_offset", "status", "item_count"
    ) == [
        (1, "ok", 2),
        (2, "unknown_topic", None),
        (3, "ok", 0),
        (4, "ok", 0),
        (5, "bad_json", None),
    ]


def collect_problems(spark, feed, *pages):
    messages_df = build.messages(
        spark, *(message(n, page, feed.topic) for n, page in enumerate(pages))
    )
    return [
        row[2]
        for row in sorted_tuples(
            flatten_feed(messages_df, feed), "msg_offset", "item_pos", "problem"
        )
    ]


def test_malformed_articles(spark):
    malformed = [
        None,
        7,
        [],
        article("a", headline=None),
        article("a", headline="text"),
        article("a", headline={"main": None}),
        article("a", byline=[]),
        article("a", byline={"original": 1}),
        article("a", _id=5),
        article("a", lead_paragraph={}),
        article("a", web_url=True),
        article("a", pub_date="2024-02-30"),
        article("a", pub_date=20240130),
    ]
    assert collect_problems(spark, feeds.NYT, article_page(*malformed)) == [
        "malformed"
    ] * len(malformed)


def test_coin_tag_may_be_null_but_not_missing_or_wrong_type(spark):
    untagged = {"response": {"docs": [article("a")]}}
    pages = [article_page("a", coin=coin) for coin in (None, "1", 1.5)]
    assert collect_problems(spark, feeds.NYT, *pages, untagged) == [
        None,
        *["malformed"] * 3,
    ]


def test_message_without_items_reports_reason(spark):
    pages = [article_page(), {"fault": "quota"}, b"{"]
    assert collect_problems(spark, feeds.NYT, *pages) == [
        "no_items",
        "no_items",
        "bad_json",
    ]


def test_missing_and_null_fields_are_null_and_utc_offsets_are_ignored(spark):
    sparse_article = {
        "byline": {"original": None},
        "pub_date": "2024-01-30T10:00:00.25+0500",
    }
    normalized_df = normalize_feed(
        build.messages(spark, message(0, article_page({}, sparse_article))), feeds.NYT
    )
    assert sorted_tuples(
        normalized_df, "item_pos", "article_id", "headline", "author", "published_date"
    ) == [
        (0, None, None, None, None),
        (1, None, None, None, datetime(2024, 1, 30, 10, 0, 0, 250000)),
    ]


def test_malformed_posts(spark):
    required_fields = ("permalink", "title", "selftext", "created_utc")
    malformed = [
        {},
        {"data": None},
        *(post(without=[name]) for name in required_fields),
        *(post(**{name: None}) for name in required_fields),
        post(score="12"),
        post(score=1.5),
        post(num_comments=True),
        post(created_utc="86400"),
        post(created_utc=253402300800),
        post(created_utc=-62135596801),
        post(created_utc=1e300),
    ]
    assert collect_problems(spark, feeds.REDDIT, post_page(*malformed)) == [
        "malformed"
    ] * len(malformed)


def test_posts_preserve_fractional_seconds_large_scores_and_null_counts(spark):
    page = post_page(
        post("/a", created_utc=1.5e9, score=2**40), post("/b", created_utc=-0.25)
    )
    feed = feeds.social_feed("https://forum.example")
    normalized_df = normalize_feed(
        build.messages(spark, message(0, page, feed.topic)), feed
    )
    assert sorted_tuples(
        normalized_df, "url", "score", "comment_count", "created_at"
    ) == [
        ("https://forum.example/a", 2**40, None, datetime(2017, 7, 14, 2, 40)),
        (
            "https://forum.example/b",
            None,
            None,
            datetime(1969, 12, 31, 23, 59, 59, 750000),
        ),
    ]


def test_feed_rejects_columns_not_in_channel_schema():
    with pytest.raises(ValueError, match="title"):
        feeds.Feed("Blog", schemas.NEWS, "items", {"title": feeds.Field("title")})


def test_tagging_sets_coin_and_preserves_other_fields(spark):
    body = {
        "currency": "credits",
        "a": None,
        "b": {"currency": 3, "é": [1.5, None, "\n"]},
    }
    rows = [
        (1, "Feed", 9, build.NOON, 500, json.dumps(body).encode()),
        (2, "Feed", 9, None, 200, b"[]"),
    ]
    tagged_df = tag_responses(build.make_df(spark, schemas.RESPONSES.ddl, rows))
    (_, value, _), skipped_row = sorted_tuples(
        tagged_df, "msg_offset", "msg_value", "status"
    )
    assert json.loads(value) == body | {"currency": 9}
    assert skipped_row == (2, None, "not_object")


def test_published_messages_match_tagged_responses(spark, data_root):
    expected = {}
    for response in read_rows(data_root / "sf0.01", "api_responses"):
        try:
            body = json.loads(response["body"].decode())
        except (AttributeError, ValueError):
            continue
        if isinstance(body, dict):
            tagged_body = body | {"currency": response["crypto_id"]}
            expected[response["response_id"]] = (response["source_name"], tagged_body)

    published = crawl_publish(spark, str(data_root / "sf0.01")).collect()
    assert len(published) == len(expected)
    for row in published:
        topic, body = expected[row.response_id]
        assert (row.topic, row.msg_key, json.loads(row.msg_value)) == (
            topic,
            None,
            body,
        )
        assert (row.currency, row.top_keys) == (
            body["currency"],
            ",".join(sorted(body)),
        )
