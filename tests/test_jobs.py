"""Tests for the database setup and maintenance jobs."""

import json
import os
from datetime import date, datetime, timedelta

import pytest

from mentionlake.feeds import NYT
from mentionlake.functions.times import parse_interval
from mentionlake.jobs import catalog, crawl, export, upkeep
from mentionlake.jobs.ingest import IngestOptions
from mentionlake.plans import dashboard
from mentionlake.queries import expand_sql
from mentionlake.queries.upkeep import setup_database
from mentionlake.schemas import NEWS_MENTIONS, RESPONSES, SOCIAL_STAGING
from mentionlake.sources.config import ConfigError
from mentionlake.sources.database import Database
from mentionlake.sources.landed import LandedTables
from mentionlake.sources.table import Table
from tests import build
from tests.build import NOON, ago, tone
from tests.compare import assert_matches_sql, sorted_tuples


@pytest.fixture
def coins_file(tmp_path):
    entries = [
        {"id": 2, "name": "Beta", "symbol": "B" * 11},
        {"id": 2, "name": "Beta Two", "note": "ignored"},
        {"id": 2, "name": "Late"},
        {"id": 3, "name": "Gamma", "symbol": "GAM"},
        {"id": 4},
        {"name": "Nameless"},
    ]
    path = tmp_path / "coins.json"
    path.write_text(json.dumps({"cryptocurrencies": entries}, indent=2))
    return str(path)


def test_setup_is_idempotent(spark, tmp_path, coins_file):
    database = Database(spark, str(tmp_path / "new"))
    catalog.setup_database(database, coins_file)
    seeded_rows = sorted_tuples(database.catalog.read())
    database.news.append(build.news(spark, {}))
    catalog.setup_database(database, coins_file)
    assert [row[:3] for row in seeded_rows] == [
        (2, None, "Beta Two"),
        (3, "GAM", "Gamma"),
    ]
    assert sorted_tuples(database.catalog.read()) == seeded_rows
    database.register_views()
    assert spark.sql("SELECT count(*) FROM news_mentions").first()[0] == 1


def test_setup_seeds_catalog_from_sample_config(spark, data_root):
    catalog_df = setup_database(spark, str(data_root / "sf0.001"))
    sql = "WITH $configuration SELECT crypto_id, symbol, name, true AS is_active FROM configured_coins"
    actual_df = catalog_df.filter("created_at IS NOT NULL").drop("created_at")
    assert_matches_sql(actual_df, data_root / "sf0.001", expand_sql(sql))


@pytest.mark.parametrize("content", [None, "", "{", '{"cryptocurrencies": 3}', "[]"])
def test_invalid_config_fails_before_reset(spark, database, tmp_path, content):
    path = tmp_path / "broken.json"
    if content is not None:
        path.write_text(content)
    with pytest.raises(ConfigError, match="broken.json"):
        catalog.reset_catalog(database, str(path))
    assert database.news.version() == 0


def test_write_manifest_requires_sources_config(spark, tmp_path, coins_file):
    with pytest.raises(ConfigError, match="sources.json"):
        crawl.write_manifest(
            spark, str(tmp_path / "sources.json"), coins_file, str(tmp_path / "out")
        )


def test_merge_catalog_preserves_created_at_and_is_idempotent(
    spark, database, coins_file
):
    database.restore(
        build.catalog(
            spark, (1, "A", "Alpha", NOON, True), (2, "B", "Beta", None, True)
        )
    )
    merged_df = catalog.merge_catalog(database, coins_file)
    assert sorted_tuples(merged_df, "crypto_id", "action") == [
        (1, "deactivated"),
        (2, "updated"),
        (3, "inserted"),
    ]
    stored_rows = sorted_tuples(database.catalog.read())
    version = database.catalog.version()
    assert stored_rows[:2] == [
        (1, "A", "Alpha", NOON, False),
        (2, None, "Beta Two", None, True),
    ]
    assert stored_rows[2][3] is not None
    assert set(
        sorted_tuples(catalog.merge_catalog(database, coins_file), "action")
    ) == {("unchanged",)}
    assert database.catalog.version() == version


def test_rescore_updates_only_sentiment_score(spark, database):
    posts_df = build.social(
        spark, {"content": "good", "score": 3, "sentiment_score": tone(-0.5)}, {}
    )
    database.restore(social=posts_df)
    rows_before = sorted_tuples(database.social.read().drop("sentiment_score"))
    report_df = upkeep.rescore_mentions(database, build.lexicon(spark))
    assert sorted_tuples(report_df) == [
        ("social", NOON.date(), 2, 1, 1, 0, 1, -0.5, 0.2202)
    ]
    assert sorted_tuples(database.social.read().drop("sentiment_score")) == rows_before


def test_engagement_upsert_is_idempotent(spark, database):
    staged_df = build.make_df(
        spark,
        SOCIAL_STAGING.ddl,
        [
            {"page_id": 1, "item_pos": 0, "url": "a", "crypto_id": 2, "score": 9},
            {"page_id": 2, "item_pos": 0, "url": "a", "crypto_id": 2},
        ],
    )
    stored_df = build.social(
        spark, {"url": "a", "crypto_id": None, "score": 1, "comment_count": 4}
    )
    for _ in range(2):
        upkeep.seed_engagement(database, stored_df)
        upkeep.upsert_engagement(database, staged_df, "monday")
    assert sorted_tuples(upkeep.read_engagement(database)) == [
        ("a", None, 9, 4, 3, "refreshed")
    ]


def test_engagement_upsert_is_incremental_and_preserved_by_compaction(spark, database):
    upkeep.seed_engagement(
        database, build.social(spark, *({"url": url, "score": 1} for url in "abcdef"))
    )
    for batch_id, urls in (("monday", "ax"), ("tuesday", "xy")):
        rows = [
            {"page_id": 1, "item_pos": n, "url": url, "score": len(batch_id)}
            for n, url in enumerate(urls)
        ]
        upkeep.upsert_engagement(
            database, build.make_df(spark, SOCIAL_STAGING.ddl, rows), batch_id
        )
    log_table = Table.open(spark, f"{database.path}/engagement_log")
    assert sorted_tuples(log_table.scan(log_table.loads()[-1:]), "url") == [
        (None,),
        ("x",),
        ("y",),
    ]
    metrics = sorted_tuples(
        upkeep.read_engagement(database), "url", "score", "sightings", "action"
    )
    assert [metrics[0], *metrics[-2:]] == [
        ("a", 6, 2, "kept"),
        ("x", 7, 2, "refreshed"),
        ("y", 7, 1, "inserted"),
    ]
    upkeep.compact_database(database)
    assert (
        sorted_tuples(
            upkeep.read_engagement(database), "url", "score", "sightings", "action"
        )
        == metrics
    )


@pytest.mark.parametrize("compat, rewritten", [(True, False), (False, True)])
def test_dashboard_refresh_matches_full_recompute(
    spark, database, data_root, tmp_path, compat, rewritten
):
    coins_df, news_df, social_df = LandedTables(
        spark, str(data_root / "sf0.001")
    ).state()
    database.restore(coins_df, social=social_df.filter("id % 3 = 0"))
    export.refresh_dashboard(database, str(tmp_path / "panels"), compat=compat)
    database.news.append(news_df)
    if rewritten:
        database.social.replace(social_df)
    else:
        database.social.append(social_df.filter("id % 3 > 0"))
    panels = export.refresh_dashboard(database, str(tmp_path / "panels"), NOON, compat)
    expected = {
        "totals": dashboard.totals(news_df, social_df, NOON),
        "top_post": dashboard.top_post(social_df, compat),
        "top_movers": dashboard.top_movers(coins_df, social_df, NOON, compat=compat),
        "news_counts": dashboard.news_counts(coins_df, news_df, NOON),
        "media_sentiments": dashboard.media_sentiments(
            coins_df, news_df, social_df, NOON, compat=compat
        ),
        "social_series": dashboard.social_series(coins_df, social_df, NOON),
        "summary": dashboard.summary(coins_df, news_df, social_df, NOON, compat),
    }
    for name, panel_df in expected.items():
        assert (panels[name].columns, sorted_tuples(panels[name])) == (
            panel_df.columns,
            sorted_tuples(panel_df),
        )


def test_setup_truncates_trailing_spaces_beyond_length_limit(spark, tmp_path):
    entries = [
        {"id": 1, "name": "Alpha" + " " * 50, "symbol": "A" * 10 + " "},
        {"id": 2, "name": " " * 50 + "B"},
    ]
    (tmp_path / "coins.json").write_text(json.dumps({"cryptocurrencies": entries}))
    database = Database(spark, str(tmp_path / "new"))
    catalog.setup_database(database, str(tmp_path / "coins.json"))
    assert sorted_tuples(database.catalog.read(), "name", "symbol") == [
        ("Alpha".ljust(50), "A" * 10)
    ]


def test_parse_interval_accepts_database_formats(spark):
    input_df = build.make_df(
        spark,
        "span string",
        [("24:00:00",), ("2 days",), ("1 day 02:30:00.5",), (None,)],
    )
    expected = [
        None,
        timedelta(days=1),
        timedelta(hours=26.5, seconds=0.5),
        timedelta(days=2),
    ]
    assert sorted_tuples(input_df.select(parse_interval("span"))) == [
        (interval,) for interval in expected
    ]


def test_daily_rollup_merges_late_mentions_by_publication_date(spark, database):
    def merge_late_mention(load_id, **fields):
        late_df = build.news(spark, {"published_date": datetime(2021, 5, 1), **fields})
        upkeep.merge_daily_rollup(database, late_df, build.social(spark), load_id)

    merge_late_mention("one", sentiment_score=tone(0.5), fetch_date=ago(days=9))
    merge_late_mention("two")
    merge_late_mention("two")
    assert sorted_tuples(upkeep.read_daily_rollup(database)) == [
        ("news", 1, date(2021, 5, 1), 2, 1, 0.5, NOON)
    ]
