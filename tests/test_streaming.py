"""Tests for streaming jobs under crashes, restarts, late duplicates and different micro-batch boundaries."""

import threading
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from mentionlake import feeds
from mentionlake.jobs.catalog import reset_catalog
from mentionlake.jobs.ingest import IngestOptions
from mentionlake.jobs.upkeep import rescore_mentions
from mentionlake.queries.defaults import create_scratch_table
from mentionlake.sources.table import StaleCheckpointError, Table
from mentionlake.streaming import alerts, live_tables
from mentionlake.streaming.downstream import LIVE_JOBS, build_live_job
from mentionlake.streaming.replay import Replay
from mentionlake.streaming.service import drain, small_state
from tests import build
from tests.build import NOON, ago, tone
from tests.compare import sorted_tuples

ARTICLES_ONLY = IngestOptions(feeds=[feeds.NYT])


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def fail_once_after(monkeypatch, table, method_name):
    """Patch a table method so that its next call completes the write and then raises `OSError`."""
    original_write = getattr(table, method_name)

    def write_then_crash(*args):
        monkeypatch.setattr(table, method_name, original_write)
        original_write(*args)
        raise OSError("power lost")

    monkeypatch.setattr(table, method_name, write_then_crash)


def test_summary_is_idempotent_on_batch_replay(spark, checkpoint, monkeypatch):
    posts_df = build.social(
        spark, {"sentiment_score": tone(-0.1)}, {"crypto_id": 77}, {}
    )
    replay = Replay([build.news(spark), posts_df], "id", cuts=[3])
    sink = create_scratch_table(spark, live_tables.OVERVIEW_SCHEMA)

    def build_job():
        return live_tables.stream_summary(
            build.catalog(spark), *replay.streams, sink, checkpoint
        )

    fail_once_after(monkeypatch, sink, "upsert")
    with pytest.raises(StreamingQueryException):
        replay.run(build_job())
    replay.run(build_job())
    assert sorted_tuples(sink.read()) == [
        (1, "Alpha", 0, 2, None, 0.0, NOON),
        (2, "Beta", 0, 0, None, None, None),
    ]


@pytest.mark.parametrize("cuts", [[], [2, 5]])
def test_top_post_changes_do_not_depend_on_batch_boundaries(spark, checkpoint, cuts):
    scores = [-3, -3, 8, 8, None, 8, 9]
    posts = [
        {"id": n, "score": score, "is_post": True} for n, score in enumerate(scores, 1)
    ]
    replay = Replay([build.social(spark, *reversed(posts))], "id", cuts=cuts)
    sink = create_scratch_table(spark, alerts.LEAD_CHANGES_SCHEMA)
    replay.run(alerts.stream_top_post(*replay.streams, sink, checkpoint))
    assert sorted_tuples(sink.read(), "id", "previous_id", "previous_score") == [
        (1, None, None),
        (3, 1, -3),
        (7, 3, 8),
    ]


def test_sentiment_flips_are_emitted_only_for_complete_days(spark, checkpoint):
    scores_by_age = {3: [0.1] * 3, 2: [-0.1] * 3 + [0.9], 1: [-0.9] * 2, 0: [-0.1] * 3}
    posts = (
        {"fetch_date": ago(days=age), "sentiment_score": tone(score)}
        for age, scores in scores_by_age.items()
        for score in scores
    )
    replay = Replay([build.social(spark, *posts)], "id", cuts=[7])
    daily, sink = (
        create_scratch_table(spark, s)
        for s in (alerts.DAILY_SENTIMENT_SCHEMA, alerts.SENTIMENT_FLIPS_SCHEMA)
    )
    replay.run(alerts.stream_sentiment_flips(*replay.streams, daily, sink, checkpoint))
    assert sink.read().isEmpty()
    for _ in range(2):
        alerts.append_sentiment_flips(daily, sink, include_latest_day=True)
    assert sorted_tuples(sink.read(), "fetch_day", "mood", "previous_day") == [
        (NOON.date(), "negative", ago(days=2).date())
    ]


def test_article_shares_are_emitted_once_regardless_of_arrival_order(
    spark, checkpoint, monkeypatch
):
    news_df = build.news(spark, {"url": "https://a"})
    ages = [
        timedelta(hours=48, microseconds=1),
        timedelta(hours=48),
        timedelta(0),
        timedelta(hours=-48),
    ]
    posts = (
        {"fetch_date": NOON - age, "content": "https://a?x https://a#y"} for age in ages
    )
    replay = Replay(
        [news_df, build.social(spark, *posts)], "fetch_date", cuts=[NOON, ago(hours=-1)]
    )
    seen_urls = create_scratch_table(spark, alerts.SEEN_URLS_SCHEMA, by_day=True)
    sink = create_scratch_table(spark, alerts.SHARES_SCHEMA)
    job = alerts.stream_article_shares(*replay.streams, seen_urls, sink, checkpoint)
    replay.run(job, slices=1)
    fail_once_after(monkeypatch, seen_urls, "append")
    with pytest.raises(StreamingQueryException):
        replay.run(job, slices=1)
    replay.run(job)
    assert sorted_tuples(sink.read(), "social_id") == [(2,), (3,), (4,)]


def test_live_table_does_not_double_count_after_compaction(spark, database, checkpoint):
    def append_and_compact():
        for _ in range(2):
            database.social.append(build.social(spark, {"created_at": NOON}))
        database.social.compact()

    def refresh_and_read_count():
        drain(build_live_job("daily_counts", database, checkpoint))
        return (
            Table.open(spark, f"{database.path}/daily_counts").read().first().mentions
        )

    append_and_compact()
    assert refresh_and_read_count() == 2
    append_and_compact()
    assert refresh_and_read_count() == 4


def test_live_table_is_correct_after_uncommitted_load_rescore_and_reset(
    spark, database, checkpoint, tmp_path
):
    def read_counts():
        return sorted_tuples(
            Table.open(spark, f"{database.path}/daily_counts").read(),
            "mentions",
            "negative",
        )

    def refresh_and_read_counts():
        drain(build_live_job("daily_counts", database, checkpoint))
        return read_counts()

    post_df = build.social(
        spark, {"created_at": NOON, "title": "bad", "sentiment_score": tone(0.5)}
    )
    database.social.append(post_df)
    uncommitted_writer = post_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(
        f"{database.social.path}/load=00000002-add-crashed/fetch_day=2024-01-31"
    )
    assert refresh_and_read_counts() == [(1, 0)]

    database.social.subscribe(f"{checkpoint}-of-another-job")
    rescore_mentions(database, build.lexicon(spark))
    assert refresh_and_read_counts() == [(1, 1)]
    with pytest.raises(StaleCheckpointError):
        database.social.subscribe(f"{checkpoint}-of-another-job")

    (tmp_path / "coins.json").write_text(
        '{"cryptocurrencies": [{"id": 1, "name": "Alpha"}]}'
    )
    reset_catalog(database, str(tmp_path / "coins.json"))
    assert read_counts() == []
    database.social.append(post_df)
    assert refresh_and_read_counts() == [(1, 0)]


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_live_job_populates_output_table(spark, database, checkpoint, name):
    post = {"content": "https://a", "created_at": NOON, "score": 1, "is_post": True}
    scored_posts = [
        {"fetch_date": ago(days=age), "sentiment_score": tone(age - 1.5)}
        for age in (1, 2)
    ] * 3
    database.news.append(build.news(spark, {"url": "https://a"}))
    database.social.append(build.social(spark, post, *scored_posts))
    drain(build_live_job(name, database, checkpoint))
    assert not Table.open(spark, f"{database.path}/{name}").read().isEmpty()


def test_small_state_caps_and_restores_shuffle_partitions(spark):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.set(conf_key, 5000)
    with small_state(session):
        assert int(session.conf.get(conf_key)) == spark.sparkContext.defaultParallelism
    assert session.conf.get(conf_key) == "5000"
