"""Tests for the dashboard panels, using a small dataset that covers every boundary condition."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from mentionlake.functions.times import utc_now
from mentionlake.jobs.export import get_current_refresh_dir, export_dashboard
from mentionlake.operators.channels import scale_by_join_fanout
from mentionlake.plans import dashboard
from mentionlake.queries import expand_sql, sql_definitions
from mentionlake.queries.dashboard import dashboard_export, live_dashboard
from mentionlake.sources.database import DatabaseSnapshot
from tests import build
from tests.build import NOON, ago, tone
from tests.compare import assert_same_rows, run_sql, sorted_tuples

COINS = [
    (1, "A", "Busy"),
    (2, "E", "Ebbing"),
    (3, "L", "Lean"),
    (4, "D", "Dormant"),
    (5, None, "Absent"),
]

# Coin ID, hours since fetch, sentiment score.
ARTICLES = [
    (1, 1, 0.5),
    (1, 24, 0.0),
    (1, 100, -0.8),
    (3, 168, -0.2),
    (4, 200, 0.3),
    (None, 2, 0.1),
]

# Coin ID, hours since fetch, hours since creation, score, comment count, sentiment score, is_post.
POSTS = [
    (1, 2, 3, 30, 4, 0.6, True),
    (1, 24, 30, 10, 1, -0.1, True),
    (1, 40, 160, 10, 2, None, True),
    (2, 30, 50, 50, 5, -0.4, True),
    (2, 60, 150, None, None, 0.0, True),
    (4, 300, 300, 999, 0, 0.2, False),
]


@pytest.fixture(scope="module")
def tables(spark):
    articles = (
        {
            "crypto_id": coin,
            "fetch_date": ago(hours=hours_since_fetch),
            "sentiment_score": tone(sentiment),
        }
        for coin, hours_since_fetch, sentiment in ARTICLES
    )
    posts = (
        {
            "crypto_id": coin,
            "fetch_date": ago(hours=hours_since_fetch),
            "created_at": ago(hours=hours_since_creation),
            "score": score,
            "comment_count": comment_count,
            "sentiment_score": tone(sentiment),
            "is_post": is_post,
        }
        for coin, hours_since_fetch, hours_since_creation, score, comment_count, sentiment, is_post in POSTS
    )
    return DatabaseSnapshot(
        build.catalog(spark, *COINS),
        build.news(spark, *articles),
        build.social(spark, *posts),
    )


def ranked_rows(panel_df):
    """Return a panel's rows sorted by position, without the position, name and symbol columns."""
    return [row[1:] for row in sorted_tuples(panel_df.drop("crypto_name", "symbol"))]


def test_totals_include_null_coin_and_window_boundary_rows(tables):
    assert sorted_tuples(dashboard.totals(tables.news, tables.social, NOON)) == [(3, 2)]


@pytest.mark.parametrize("compat, winner", [(True, 5), (False, 4)])
def test_top_post(tables, compat, winner):
    assert sorted_tuples(dashboard.top_post(tables.social, compat), "id") == [(winner,)]


def test_top_movers_report_drop_to_zero_as_no_change(tables):
    movers_df = dashboard.top_movers(tables.catalog, tables.social, NOON)
    assert ranked_rows(movers_df) == [(1, 100.0), (2, 0.0), (3, 0.0)]


def test_corrected_top_movers_report_drop_and_count_boundary_rows_once(tables):
    movers = ranked_rows(
        dashboard.top_movers(tables.catalog, tables.social, NOON, None, compat=False)
    )
    assert (movers[0], movers[-1]) == ((1, 40, 10, 300.0), (2, 0, 50, -100.0))


@pytest.mark.parametrize("compat, change", [(True, -200.0), (False, 200.0)])
def test_negative_baseline_flips_sign_only_in_compat_mode(spark, compat, change):
    posts_df = build.social(
        spark, {"score": 5}, {"score": -5, "fetch_date": ago(hours=30)}
    )
    movers_df = dashboard.top_movers(
        build.catalog(spark), posts_df, NOON, compat=compat
    )
    assert sorted_tuples(movers_df.filter("crypto_id = 1"), "change") == [(change,)]


def test_news_counts_exclude_coins_without_recent_news(tables):
    assert ranked_rows(dashboard.news_counts(tables.catalog, tables.news, NOON)) == [
        (1, 3),
        (3, 1),
    ]


def test_media_sentiments_include_join_fanout_and_exclude_stale_coins(tables):
    assert ranked_rows(dashboard.media_sentiments(*tables, NOON, k=5)) == [
        (1, 6, 3, 3, 3),
        (2, 0, 0, 1, 1),
        (3, 0, 1, 0, 0),
        (5, 0, 0, 0, 0),
    ]


def test_corrected_media_sentiments_count_the_last_day(tables):
    panel_df = dashboard.media_sentiments(*tables, NOON, compat=False)
    assert ranked_rows(panel_df) == [
        (1, 4, 2, 0, 1, 1),
        (2, 0, 0, 0, 0, 0),
        (3, 0, 0, 0, 0, 0),
    ]


def test_social_series_fills_gaps_and_covers_only_seven_days(tables):
    series_df = dashboard.social_series(tables.catalog, tables.social, NOON)
    assert sorted_tuples(series_df, "crypto_id", "mentions") == [
        (1, [0, 0, 0, 0, 0, 1, 1]),
        (2, [1, 0, 0, 0, 1, 0, 0]),
        (3, [0, 0, 0, 0, 0, 0, 0]),
    ]


@pytest.mark.parametrize(
    "compat, busy",
    [(True, (1, 0.0, 9, 9, 1.0, 0.0)), (False, (1, 100.0, 3, 3, 1.0, 0.0))],
)
def test_summary(tables, compat, busy):
    assert ranked_rows(dashboard.summary(*tables, NOON, compat)) == [
        (5, 0.0, 0, 0, None, None),
        busy,
        (4, 0.0, 1, 1, 1.0, 1.0),
        (2, -100.0, 2, 0, 0.0, None),
        (3, 0.0, 0, 1, None, 0.0),
    ]


def test_near_zero_negative_mean_is_flagged_negative(spark):
    posts_df = spark.range(100_000).selectExpr(
        "1L AS crypto_id",
        "TIMESTAMP_NTZ '2024-01-01' AS fetch_date",
        "CAST(IF(id = 0, -0.0001, 0) AS DECIMAL(5, 4)) AS sentiment_score",
        "0 AS score",
        "0 AS comment_count",
    )
    summary_df = dashboard.summary(
        build.catalog(spark), build.news(spark), posts_df, NOON
    )
    assert sorted_tuples(summary_df, "crypto_id", "social_sentiment_score") == [
        (1, 0.0),
        (2, None),
    ]


def read_exported_panel(spark, output_dir, panel):
    files = Path(get_current_refresh_dir(spark, output_dir), panel).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_export_replaces_previous_export_only_when_complete(spark, tables, tmp_path):
    output_dir = str(tmp_path)
    export_dashboard(tables, NOON, output_dir)
    (tmp_path / "refresh=00000002" / "totals").mkdir(parents=True)
    assert read_exported_panel(spark, output_dir, "totals") == [
        {"news_count": 3, "social_count": 2}
    ]
    assert read_exported_panel(spark, output_dir, "top_post") == [
        {"id": 5, "url": None}
    ]

    export_dashboard(
        DatabaseSnapshot(*(table.limit(0) for table in tables)), NOON, output_dir
    )
    assert read_exported_panel(spark, output_dir, "totals") == [
        {"news_count": 0, "social_count": 0}
    ]
    assert (
        read_exported_panel(spark, output_dir, "top_post")
        == read_exported_panel(spark, output_dir, "summary")
        == []
    )


def panel_metrics_from_sql(data_dir, as_of, fetch_cutoff):
    """Compute all panel metrics at `as_of` in SQL, using mentions fetched up to `fetch_cutoff`."""
    metrics = []
    filtered_ctes = ", ".join(
        f"{table} AS (FROM main.{table} WHERE fetch_date <= TIMESTAMP '{fetch_cutoff}')"
        for table in ("news_mentions", "social_mentions")
    )
    for (
        panel
    ) in "totals top_post top_movers news_counts media_sentiments social_series summary".split():
        sql = sql_definitions()[panel].replace(
            expand_sql("$as_of"), f"TIMESTAMP '{as_of}'"
        )
        columns, rows = run_sql(data_dir, f"WITH {filtered_ctes} FROM ({sql})")
        for row_number, row in enumerate(sorted(rows), 1):
            record = dict(zip(columns, row))
            position = record.pop("position", row_number)
            record |= {
                f"mentions_{n}": v for n, v in enumerate(record.pop("mentions", []), 1)
            }
            metrics += [
                (panel, position, name, None if value is None else float(value))
                for name, value in record.items()
                if name not in ("crypto_name", "symbol", "url")
            ]
    return metrics


def test_export_contains_all_panel_metrics(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_same_rows(
        dashboard_export(spark, str(data_dir)),
        panel_metrics_from_sql(data_dir, NOON, datetime.max),
    )


def test_live_refresh_includes_mentions_fetched_up_to_refresh_time(spark, data_root):
    data_dir = data_root / "sf0.01"
    refresh_times = (ago(days=1), NOON, utc_now())
    expected = [
        (n, *metric)
        for n, as_of in enumerate(refresh_times, 1)
        for metric in panel_metrics_from_sql(data_dir, as_of, as_of)
    ]
    assert_same_rows(live_dashboard(spark, str(data_dir)), expected)


@pytest.mark.parametrize("ansi", [True, False])
def test_fanout_scaling_beyond_64_bits_is_exact_or_raises_overflow_error(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    metrics_df = session.range(1).selectExpr(
        "id + 140000000000000 AS score", "id + 70000 AS news_count"
    )
    assert (
        metrics_df.select(scale_by_join_fanout("score", "news", wide=True)).first()[0]
        == 98 * 10**17
    )
    with pytest.raises(PySparkException, match="exceeds 64 bits"):
        metrics_df.select(scale_by_join_fanout("score", "news")).collect()
