"""Tests for the reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta
from statistics import correlation

from mentionlake.plans import audits, communities, quality, reactions, subjects, volume
from tests import build
from tests.build import NOON, ago, message
from tests.compare import assert_same_rows, sorted_tuples

TICK = timedelta(microseconds=1)


def test_reaction_windows_include_start_and_exclude_end(spark):
    times = [ago(hours=6) - TICK, ago(hours=6), NOON - TICK, NOON, ago(hours=-6)]
    scores = [0.9, 0.2, None, -0.5, 0.9]
    posts = (
        {"created_at": t, "sentiment_score": build.tone(s)}
        for t, s in zip(times, scores)
    )
    news_df = build.news(
        spark, {"published_date": NOON}, {"published_date": NOON, "crypto_id": 2}, {}
    )
    assert sorted_tuples(
        reactions.news_reaction(news_df, build.social(spark, *posts))
    ) == [
        (1, 1, 2, 1, 0.2, -0.5),
        (2, 2, 0, 0, None, None),
    ]


def test_latest_news_one_day_lookback_is_inclusive(spark):
    times = [
        NOON - TICK,
        NOON,
        ago(days=-1) - TICK,
        ago(days=-1),
        ago(days=-1) + TICK,
        None,
    ]
    posts_df = build.social(
        spark, *({"created_at": time, "is_post": True} for time in times)
    )
    news_df = build.news(spark, *[{"published_date": NOON}] * 2)
    assert sorted_tuples(
        reactions.latest_news_before_post(news_df, posts_df).drop("news_sentiment")
    ) == [
        (1, None, None),
        (2, 2, 0),
        (3, 2, 86399),
        (4, 2, 86400),
        (5, None, None),
        (6, None, None),
    ]


def test_author_burst_continues_at_exact_ten_minute_gap(spark):
    rows = [
        (ago(minutes=20), "r/A"),
        (ago(minutes=10), "r/a"),
        (NOON, None),
        (ago(minutes=-10) + TICK, "b"),
    ]
    posts = [
        {"created_at": time, "subreddit": subreddit, "author": "ann"}
        for time, subreddit in rows
    ]
    deleted_author_posts = [post | {"author": "[deleted]"} for post in posts]
    assert sorted_tuples(
        communities.author_bursts(build.social(spark, *posts, *deleted_author_posts))
    ) == [("ann", 1, ago(minutes=20), NOON, 3, 1, None)]


def test_coins_match_independently_by_name_and_by_exact_symbol(spark):
    coins_df = build.catalog(
        spark,
        (1, "AL", "Alpha"),
        (2, None, "Alpha & Co"),
        (3, "AL", "***"),
        (4, "X", "É"),
    )
    posts_df = build.social(
        spark, {"title": "ALPHA", "content": "co, al e"}, {"content": "$AL alphas é"}
    )
    assert sorted_tuples(
        subjects.detect_coins(coins_df, build.news(spark), posts_df).drop("channel")
    ) == [
        (1, 1, True, False, True),
        (1, 2, True, False, False),
        (2, 1, False, True, True),
        (2, 3, False, True, False),
        (2, 4, True, False, False),
    ]


def test_lead_lag_matches_pearson_correlation(spark):
    news_counts = [1, 0, 4, 0, 2]
    post_counts = [0, 2, 1, 7, 0]

    def make_daily_rows(column, counts):
        return [
            {column: datetime(2024, 1, day)}
            for day, n in enumerate(counts, 1)
            for _ in range(n)
        ]

    result_df = volume.news_social_lead_lag(
        build.catalog(spark),
        build.news(spark, *make_daily_rows("published_date", news_counts)),
        build.social(spark, *make_daily_rows("created_at", post_counts)),
        date(2024, 1, 1),
        date(2024, 1, 5),
        max_lag=1,
    )
    mentioned_coin_rows = [
        (1, -1, 4, correlation(news_counts[1:], post_counts[:-1])),
        (1, 0, 5, correlation(news_counts, post_counts)),
        (1, 1, 4, correlation(news_counts[:-1], post_counts[1:])),
    ]
    assert_same_rows(
        result_df,
        mentioned_coin_rows
        + [(2, lag, n, None) for _, lag, n, _ in mentioned_coin_rows],
    )


def test_coverage_gaps_reports_earliest_gap_on_tie(spark):
    news_df = build.news(
        spark, {"fetch_date": ago(days=2)}, {"fetch_date": ago(days=40)}
    )
    posts_df = build.social(spark, *({"fetch_date": ago(days=age)} for age in range(5)))
    gaps_df = volume.coverage_gaps(
        build.catalog(spark), news_df, posts_df, date(2024, 1, 27), NOON
    )
    assert sorted_tuples(gaps_df)[:3] == [
        (1, "news", 1, 2, date(2024, 1, 27), ago(days=2), False),
        (1, "social", 5, 0, None, NOON, False),
        (2, "news", 0, 5, date(2024, 1, 27), None, True),
    ]


def test_offset_audit_reports_duplicates_and_gaps(spark):
    records = [
        *(message(offset, None) for offset in (3, 3, 6, 9)),
        message(7, None, time=NOON),
    ]
    assert sorted_tuples(audits.offset_audit(build.messages(spark, *records))) == [
        ("NYTimes", 0, 4, 1, 3, 10, 3, 2, 1)
    ]


def test_url_variants_ignore_tracking_but_not_other_parameters(spark):
    urls = [
        "https://a/x",
        "HTTPS://A/X/ ",
        "https://a/x?utm_source=feed#top",
        "https://a/x?id=2",
        None,
    ]
    news_df = build.news(spark, *({"url": url} for url in urls))
    assert sorted_tuples(quality.url_variants(news_df, build.social(spark))) == [
        ("news", "https://a/x", 3, 3, 1)
    ]


def test_table_integrity_counts_violations_per_constraint(spark):
    posts_df = build.social(
        spark,
        {"id": 1, "url": "u", "post_id": None},
        {"id": 1, "url": "u", "crypto_id": 9},
        {"url": "u", "author": "a" * 101, "sentiment_score": build.tone(-1.5)},
    )
    assert sorted_tuples(
        quality.table_integrity(build.catalog(spark), build.news(spark, {}), posts_df)
    ) == [
        ("news", 1, 0, 0, 0, 0, 0, 0),
        ("social", 3, 1, 1, 1, 1, 1, 2),
    ]
