"""Query tests on small synthetic datasets with hand-computed results, covering ties, nulls and boundaries."""

import json
from datetime import date, datetime

import pytest

from mentionlake import schemas
from mentionlake.queries import all_queries
from tests import build
from tests.build import NOON, ago, article, article_page, message, post, post_page, tone
from tests.compare import assert_same_rows, sorted_tuples


def january(day: int, *time: int) -> datetime:
    return datetime(2024, 1, day, *time)


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on tables given as lists of rows. Mention tables default to empty."""

    def run_query(name, news=(), social=(), coins=(), **extra_tables):
        tables = {
            schemas.CATALOG.name: build.catalog(spark, *coins),
            schemas.NEWS_MENTIONS.name: build.news(spark, *news),
            schemas.SOCIAL_MENTIONS.name: build.social(spark, *social),
        }
        for schema_name, rows in extra_tables.items():
            schema = getattr(schemas, schema_name.upper())
            tables[schema.name] = build.make_df(spark, schema.ddl, rows)
        for table_name, rows in tables.items():
            rows.coalesce(1).write.parquet(str(tmp_path / f"{table_name}.parquet"))
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def test_rolling_weekly_mean_is_mention_weighted_and_includes_prior_month(query):
    sentiments = [
        (datetime(2023, 12, 25), 1),
        (datetime(2023, 12, 26), -0.6),
        (None, 1),
    ]
    sentiments += [(january(1), 0.3), (january(1, 23, 59), 0.6), (january(1), None)]
    series_df = query(
        "daily_coin_series",
        social=[{"created_at": t, "sentiment_score": tone(s)} for t, s in sentiments],
    )
    assert series_df.count() == 2 * 2 * 31
    assert_same_rows(
        series_df.filter(
            "crypto_id = 1 AND channel = 'social' AND day(event_day) IN (1, 7, 8)"
        ).drop("channel"),
        [
            (1, date(2024, 1, 1), 3, 0.45, 4, 0.1),
            (1, date(2024, 1, 7), 0, None, 3, 0.45),
            (1, date(2024, 1, 8), 0, None, 0, None),
        ],
    )


def test_rollup_distinguishes_null_coin_from_subtotal(query):
    posts = [
        {"crypto_id": None, "author": "Ann", "sentiment_score": tone(0)},
        {"author": "ann", "fetch_date": january(28, 23), "sentiment_score": tone(-0.5)},
        {"author": "[deleted]", "fetch_date": january(29)},
    ]
    assert sorted_tuples(query("mention_rollup", social=posts)) == [
        (0, None, None, None, 3, 1, 1, -0.25, 2),
        (1, "social", None, None, 3, 1, 1, -0.25, 2),
        (2, "social", None, None, 1, 1, 0, 0.0, 1),
        (2, "social", 1, None, 2, 0, 1, -0.5, 1),
        (3, "social", None, date(2024, 1, 29), 1, 1, 0, 0.0, 1),
        (3, "social", 1, date(2024, 1, 22), 1, 0, 1, -0.5, 1),
        (3, "social", 1, date(2024, 1, 29), 1, 0, 0, None, 0),
    ]


def test_tied_coins_share_rank_and_rank_change_is_null_after_gap_day(query):
    def make_mentions(*coin_days):
        return [
            {"crypto_id": coin, "fetch_date": january(day)} for coin, day in coin_days
        ]

    news = make_mentions((1, 1), (2, 2), (None, 2))
    social = make_mentions((2, 1), (1, 2), (2, 2), (2, 2), (1, 4))
    shares_df = query("share_of_voice", news, social)
    assert [
        (coin, day.day, *rest) for coin, day, *rest in sorted_tuples(shares_df)
    ] == [
        (1, 1, 1, 0.5, 1, None),
        (1, 2, 1, 0.25, 2, -1),
        (1, 4, 1, 1.0, 1, None),
        (2, 1, 1, 0.5, 1, None),
        (2, 2, 3, 0.75, 1, 0),
    ]


def test_spike_requires_at_least_five_mentions_and_three_times_baseline(query):
    counts = {(1, 1): 14, (1, 8): 6, (2, 1): 15, (2, 8): 6, (2, 20): 4, (2, 28): 5}
    posts = [
        {"crypto_id": c, "created_at": january(day)}
        for (c, day), n in counts.items()
        for _ in range(n)
    ]
    posts[16]["score"] = posts[17]["score"] = -3
    assert sorted_tuples(query("mention_spikes", social=posts)) == [
        (1, date(2024, 1, 8), 6, 2.0, None, 17),
        (2, date(2024, 1, 28), 5, 0.0, None, 46),
    ]


def test_sentiment_drivers_count_repeats_ignore_negation_and_break_ties_by_token(query):
    lexicon = [
        ("good", "word", 1.5),
        ("best", "word", 3.0),
        ("x", "word", -1.0),
        ("flat", "word", 0.0),
    ]
    posts = [
        {"title": "not GOOD!", "content": "flat x (good)"},
        {"crypto_id": None, "title": "good"},
    ]
    assert sorted_tuples(
        query(
            "sentiment_drivers",
            [{"headline": "best", "content": "good"}],
            posts,
            lexicon=lexicon,
        )
    ) == [
        (1, "negative", 1, "x", 1, -1.0),
        (1, "positive", 1, "best", 1, 3.0),
        (1, "positive", 2, "good", 2, 3.0),
    ]


def test_top_posts_rank_null_scores_last_and_exclude_comments(query):
    rows = [(None, True), (-2, True), (-2, True), (9, False), (9, None), (None, True)]
    ranked_df = query(
        "top_posts_per_coin",
        social=[{"score": score, "is_post": is_post} for score, is_post in rows],
    )
    assert sorted_tuples(ranked_df, "position", "id") == [(1, 2), (2, 3), (3, 1)]


def test_community_grouping_ignores_case_but_not_whitespace(query):
    posts = [
        {
            "subreddit": "R/B",
            "author": "[deleted]",
            "score": 2,
            "sentiment_score": tone(0.5),
        },
        {"subreddit": "r/b", "author": "ann", "score": -5},
        {"subreddit": "r/b "},
        {"subreddit": "r/a"},
        {},
    ]
    assert sorted_tuples(
        query("community_leaderboard", social=posts).drop("crypto_id")
    ) == [
        (1, "r/b", 2, 0.5, 1, -3, None, 0.5),
        (2, "r/a", 1, 0.25, 0, None, None, None),
        (3, "r/b ", 1, 0.25, 0, None, None, None),
    ]


def test_comentions_match_case_insensitive_name_or_exact_symbol(query):
    texts = [
        ("ALPHA alpha", "BET"),
        ("ALP/beta", None),
        ("alp", "Beta"),
        ("Alphabet", "bet"),
        (None, None),
    ]
    pairs_df = query(
        "coin_comentions",
        social=[{"title": title, "content": content} for title, content in texts],
    )
    assert_same_rows(pairs_df, [(1, 2, 2, 2, 3, 2 * 5 / (2 * 3))])


def test_trending_terms_window_start_is_inclusive(query):
    titles = [
        (ago(days=7), "Moon moon café fork up"),
        (NOON, "moon cafe fork up"),
        (NOON, "fork"),
    ]
    titles += [
        (ago(days=7, microseconds=1), "fork"),
        (ago(days=14, microseconds=1), "moon"),
    ]
    trending_df = query(
        "trending_terms",
        social=[{"fetch_date": time, "title": title} for time, title in titles],
    )
    assert sorted_tuples(trending_df) == [
        (1, 1, "moon", 2, 0, 3.0),
        (1, 2, "fork", 3, 1, 2.0),
    ]


def test_syndicated_headlines_group_by_normalized_text_and_sort_null_dates_last(query):
    news = [
        {"headline": "Coin up!", "crypto_id": None},
        {"headline": " COIN,  up", "published_date": NOON, "article_id": "b"},
        {"headline": "coin up", "published_date": NOON},
        *({"headline": headline} for headline in ("up coin", "cóin up", "?", "!")),
    ]
    assert sorted_tuples(query("syndicated_headlines", news)) == [
        ("coin up", 3, 2, 1, 2, NOON, NOON)
    ]


def response(response_id, body, status=200, source="NYTimes", coin=1, time=NOON):
    return (
        response_id,
        source,
        coin,
        time,
        status,
        json.dumps(body).encode() if isinstance(body, dict) else body,
    )


def test_feed_health_assigns_one_body_category_regardless_of_status(query):
    cases = [
        (None, None),
        (b"[]", 200),
        ({"response": {"docs": None}}, 200),
        (article_page(), 200),
    ]
    cases.append((article_page("a", None), 500))
    responses = [response(n, *case) for n, case in enumerate(cases)]
    responses.append(
        response(9, article_page("a"), source="nytimes", time=ago(microseconds=1))
    )
    assert sorted_tuples(query("feed_health", responses=responses)) == [
        ("NYTimes", NOON, 5, 2, 2, 1, 1, 1, 2),
        ("nytimes", ago(hours=1), 1, 0, 0, 1, 0, 0, 0),
    ]


def test_source_coin_pair_is_retried_if_latest_attempt_by_time_and_id_failed(query):
    coins = {
        "cryptocurrencies": [
            *({"id": n, "name": "Coin"} for n in (1, 2, 3, 3)),
            {"id": 4},
        ]
    }
    files = [
        ("currencies.json", json.dumps(coins)),
        ("sources.json", '[{"name": "NYTimes", "url": "u"}]'),
    ]
    responses = [
        response(1, {}),
        response(2, {}, None),
        response(3, b"{"),
        response(9, None, time=ago(days=1)),
    ]
    responses += [
        response(4, None, coin=2),
        response(5, {}, coin=2),
        response(6, None, coin=7),
    ]
    assert sorted_tuples(
        query("crawl_retry_list", responses=responses, config_files=files)
    ) == [
        ("NYTimes", 1, "last_failed", 4, 2, NOON),
        ("NYTimes", 3, "never_fetched", 0, 0, None),
    ]


def test_ingest_funnel_counts_each_item_under_first_drop_reason(query):
    nyt_message = message(
        1,
        article_page(
            None, article("a", _id=None), "old", "a", "a", article(None), article(None)
        ),
    )
    guardian = {"currency": None, "response": {"results": [{"id": "g", "webUrl": "a"}]}}
    messages = [
        nyt_message,
        nyt_message,
        message(2, b"\xff"),
        message(3, guardian, "TheGuardian"),
        message(4, {}, "Other"),
    ]
    assert sorted_tuples(
        query("ingest_funnel", [{"url": "old"}], messages=messages).drop("msg_day")
    ) == [
        ("NYTimes", 2, 1, 7, 1, 1, 1, 1, 3),
        ("TheGuardian", 1, 0, 1, 0, 0, 0, 1, 0),
    ]


def test_url_is_attributed_to_first_coin_with_stored_rows_taking_precedence(query):
    coin_urls = [
        (2, "b"),
        (2, "b"),
        (None, "a"),
        (1, "a"),
        (2, "a"),
        (2, "B"),
        (1, None),
        (2, None),
    ]
    staged = [
        {"page_id": 0, "item_pos": n, "crypto_id": coin, "url": url}
        for n, (coin, url) in enumerate(coin_urls)
    ]
    conflicts_df = query(
        "cross_coin_urls",
        [{"url": "b"}],
        [{"url": "B"}],
        news_staging=staged,
        social_staging=[],
    )
    assert sorted_tuples(conflicts_df) == [("news", 1, 2, 2, "a")]


def test_payload_drift_reports_malformed_items_by_cause(query):
    articles = [
        article("a"),
        article("b", byline="Ann"),
        article("c", pub_date="yesterday"),
        7,
    ]
    messages = [
        message(1, article_page(*articles)),
        message(2, article_page(article("d", pub_date="2024-01-01"), coin="1")),
        message(3, post_page(post(without=["title"])), "Reddit"),
    ]
    drift_df = query("payload_drift", messages=messages).filter("malformed > 0")
    assert sorted_tuples(drift_df, "field", "json_type", "items", "malformed") == [
        ("(item)", "integer", 1, 1),
        ("byline", "string", 1, 1),
        ("currency", "string", 1, 1),
        ("data.title", "absent", 1, 1),
        ("pub_date", "string", 2, 1),
    ]


def test_url_normalization_ignores_tracking_parameters_in_any_position(query):
    urls = [
        "/x?id=2",
        "/x?utm_source=f&id=2",
        "/X/?id=2&ref=a#top",
        "/x?gclid=1&id=2&fbclid=2",
        "/x?href=1&id=2",
    ]
    urls += ["/y", "/y?utm_medium=m", "/z", "/z", None]
    assert sorted_tuples(query("url_variants", [{"url": url} for url in urls])) == [
        ("news", "/x?id=2", 4, 4, 1),
        ("news", "/y", 2, 2, 6),
    ]


def test_mention_matching_own_and_another_coin_is_on_topic(query):
    posts = [
        {"title": "alpha or Beta"},
        {"content": "BET"},
        {},
        {"crypto_id": None, "title": "Alpha"},
    ]
    assert sorted_tuples(query("search_precision", [{"headline": "alp"}], posts)) == [
        (1, 4, 1, 1, 0.25)
    ]


def test_sliding_window_includes_start_and_excludes_end(query):
    news = [
        {"fetch_date": ago(hours=18, microseconds=1), "sentiment_score": tone(0.5)},
        {"crypto_id": None},
    ]
    windows_df = query("stream_sliding_metrics", news, [{"score": -4}]).drop(
        "crypto_id"
    )
    assert sorted_tuples(windows_df) == [
        *((ago(hours=age), 1, 0, 0.5, None, None, None) for age in (42, 36, 30, 24)),
        *((ago(hours=age), 0, 1, None, None, None, -4) for age in (18, 12, 6, 0)),
    ]
