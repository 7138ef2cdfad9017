"""Tests comparing sketch estimates with exact results, on sample data and on inputs that saturate the sketches."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
import regex

from mentionlake.plans import sketches
from mentionlake.queries import reports
from tests import build
from tests.compare import read_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def posts(folder):
    return [
        post
        for post in read_rows(folder, "social_mentions")
        if post["crypto_id"] is not None
    ]


def exact_audiences(posts, key_func):
    authors_by_key = defaultdict(set)
    for post in posts:
        if post["author"] not in (None, "[deleted]"):
            authors_by_key[key_func(post)].add(post["author"])
    return dict(authors_by_key)


def test_distinct_authors(spark, folder, posts):
    daily_authors = exact_audiences(
        posts, lambda post: (post["crypto_id"], post["fetch_date"].date())
    )
    rows = reports.approx_distinct_authors(spark, str(folder)).collect()
    assert sorted(row[:2] for row in rows) == sorted(daily_authors)
    for coin, day, *estimates in rows:
        weekly_authors = set().union(
            *(daily_authors.get((coin, day - timedelta(days=n)), ()) for n in range(7))
        )
        assert estimates == pytest.approx(
            [len(daily_authors[coin, day]), len(weekly_authors)], rel=0.05, abs=1
        )


def test_score_quantiles(spark, folder, posts):
    values = defaultdict(list)
    for post in posts:
        for metric in ("score", "comment_count"):
            if post["is_post"] and post[metric] is not None:
                values[post["crypto_id"], metric].append(post[metric])
    rows = reports.approx_score_quantiles(spark, str(folder)).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(v)) for key, v in values.items()
    )
    for coin, metric, n, *estimates in rows:
        sorted_values = sorted(values[coin, metric])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * n)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]


def test_frequent_terms(spark, folder):
    weekly_counts = defaultdict(Counter)
    for channel, title_col in (("news", "headline"), ("social", "title")):
        for row in read_rows(folder, f"{channel}_mentions"):
            day = row["fetch_date"].date()
            terms = regex.findall(
                r"[\p{L}\p{N}]{4,}", f"{row[title_col] or ''} {row['content'] or ''}"
            )
            weekly_counts[channel, day - timedelta(days=day.weekday())].update(
                map(str.lower, terms)
            )
    reported_terms = defaultdict(set)
    for channel, week, term, estimate, total in reports.approx_frequent_terms(
        spark, str(folder)
    ).collect():
        counts = weekly_counts[channel, week]
        assert total == counts.total()
        assert (
            counts[term] >= 0.004 * total
            and abs(estimate - counts[term]) <= 0.001 * total
        )
        reported_terms[channel, week].add(term)
    for key, counts in weekly_counts.items():
        min_count = 0.005 * counts.total()
        assert {
            term for term, count in counts.items() if count >= min_count
        } <= reported_terms[key]


def assert_overlap_close(estimate, union_size, intersection_size):
    assert abs(estimate.either_authors - union_size) <= 0.05 * union_size + 1
    assert (
        abs(estimate.shared_authors - intersection_size)
        <= 0.1 * intersection_size + 0.01 * union_size + 1
    )
    assert 0 <= estimate.shared_authors <= estimate.either_authors


def test_audience_overlap(spark, folder, posts):
    authors_by_coin = exact_audiences(posts, lambda post: post["crypto_id"])
    rows = reports.approx_audience_overlap(spark, str(folder)).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(authors_by_coin), 2)
    )
    for row in rows:
        a = authors_by_coin[row.coin_a]
        b = authors_by_coin[row.coin_b]
        assert_overlap_close(row, len(a | b), len(a & b))


@pytest.fixture(scope="module")
def crowd(spark):
    """Return posts for two coins with 200,000 authors each, half of them shared. Nearly every term is unique."""
    return spark.range(400_000).selectExpr(
        "id DIV 200000 AS crypto_id",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 2)) AS fetch_date",
        "string(id - id DIV 200000 * 100000) AS author",
        "CASE WHEN id % 1000 < 5 THEN 'common' WHEN id % 1000 < 8 THEN 'rare' ELSE 'word' || id END"
        " AS title",
        "'' AS content",
    )


def test_saturated_sketches_stay_small_and_accurate(spark, crowd):
    daily_sketches_df = sketches.daily_author_sketches(crowd)
    assert daily_sketches_df.selectExpr("max(octet_length(sketch))").first()[0] < 17_000
    for row in sketches.rolling_audience(daily_sketches_df).collect():
        assert row[2:] == pytest.approx(
            (100_000, 100_000 * row.fetch_day.day), rel=0.05
        )
    assert_overlap_close(sketches.audience_overlap(crowd).first(), 300_000, 100_000)
    (term_row,) = sketches.frequent_terms(build.news(spark), crowd).collect()
    assert (term_row.term, term_row.estimate) == (
        "common",
        pytest.approx(2000, abs=400),
    )


def test_empty_string_counts_as_author(spark):
    posts_df = build.social(
        spark, {"author": ""}, {"author": "[deleted]"}, {"author": None}
    )
    assert sketches.rolling_audience(sketches.daily_author_sketches(posts_df)).first()[
        2:
    ] == (1, 1)
