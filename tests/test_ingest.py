"""Tests for batch ingestion. The malformed messages are synthetic."""

import pytest

from mentionlake import feeds
from mentionlake.functions.times import utc_now
from mentionlake.jobs.ingest import (
    ABORT_MESSAGE,
    SKIP_ROW,
    IngestOptions,
    append_news,
    ingest_messages,
    find_abort_causes,
)
from mentionlake.jobs.recovery import recovered_mentions, replay_rejects
from mentionlake.schemas import NEWS, NEWS_MENTIONS, NEWS_STAGING
from tests import build
from tests.build import NOON, article, article_page, message, post, post_page, tone
from tests.compare import sorted_tuples


@pytest.fixture
def articles_only(spark):
    return IngestOptions(build.lexicon(spark), feeds=[feeds.NYT])


def test_every_message_and_item_is_stored_or_rejected_with_a_reason(spark, database):
    existing_df = build.news(spark, {"id": 40, "url": "old"})
    database.restore(news=existing_df)
    redelivered_message = message(
        1, article_page("a", "old", article(None), None, article("b", _id=None))
    )
    messages_df = build.messages(
        spark,
        message(2, article_page("a", "b", {"_id": "untitled"}, coin=2)),
        redelivered_message,
        redelivered_message,
        message(3, article_page("c", coin=77)),
        message(4, b"\xff"),
        message(5, article_page()),
        message(6, article_page("d"), "Elsewhere"),
        message(7, post_page(post("/a"), post("/b", score=2**31), coin=None), "Reddit"),
    )
    started_at = utc_now()
    load_id = ingest_messages(
        database, messages_df, IngestOptions(build.lexicon(spark))
    )

    inserted_df = database.news.read_load(load_id)
    assert sorted_tuples(
        inserted_df, "id", "crypto_id", "url", "sentiment_score", "read_count"
    ) == [
        (41, 1, "a", tone(0.4404), None),
        (42, 1, None, tone(0.4404), None),
        (43, 2, "b", tone(0.4404), None),
        (44, 2, None, tone(0), None),
    ]
    assert all(
        started_at <= created_at <= utc_now()
        for (created_at,) in sorted_tuples(inserted_df, "created_at")
    )
    assert sorted_tuples(
        database.news.read().filter("id = 40"), *NEWS_MENTIONS.columns
    ) == sorted_tuples(existing_df)
    assert sorted_tuples(
        database.social.read(), "id", "crypto_id", "score", "is_post"
    ) == [(1, None, None, True)]
    assert sorted_tuples(
        database.rejects.read(), "msg_offset", "item_pos", "reason"
    ) == [
        (1, 1, "duplicate_url"),
        (1, 3, "malformed"),
        (1, 4, "missing_required"),
        (2, 0, "duplicate_url"),
        (3, 0, "unknown_coin"),
        (4, None, "bad_utf8"),
        (5, None, "no_items"),
        (6, None, "unknown_topic"),
        (7, 1, "bad_value"),
    ]


def test_reingesting_messages_does_not_duplicate_mentions(
    spark, database, articles_only
):
    messages_df = build.messages(spark, message(1, article_page("a", article(None))))
    for _ in range(2):
        ingest_messages(database, messages_df, articles_only)
    assert sorted_tuples(database.news.read(), "id", "url") == [(1, "a"), (2, None)]


def test_retry_completes_partially_failed_load(
    spark, database, articles_only, monkeypatch
):
    messages_df = build.messages(spark, message(1, article_page("a", "a")))

    def fail_append(*_):
        raise OSError("power lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(database.news, "append", fail_append)
        ingest_messages(database, messages_df, articles_only, "evening")
    ingest_messages(database, messages_df, articles_only, "evening")
    assert sorted_tuples(database.news.read(), "item_pos") == [(0,)]
    assert sorted_tuples(database.rejects.read(), "item_pos") == [(1,)]


def test_abort_message_mode_reports_abort_cause_per_message(spark, database):
    pages = [article_page("a"), article_page("a", "b"), article_page("b", None, "c")]
    messages_df = build.messages(
        spark, *(message(n, page) for n, page in enumerate(pages))
    )
    load_id = ingest_messages(
        database, messages_df, IngestOptions(feeds=[feeds.NYT], on_error=ABORT_MESSAGE)
    )
    assert sorted_tuples(database.news.read(), "msg_offset", "url") == [
        (0, "a"),
        (2, "b"),
    ]
    assert sorted_tuples(
        find_abort_causes(database, load_id), "msg_offset", "item_pos", "reason"
    ) == [
        (1, 0, "duplicate_url"),
        (2, 1, "malformed"),
    ]
    assert sorted_tuples(
        database.rejects.read().filter("reason = 'abandoned'"), "url"
    ) == [("b",), ("c",)]


def test_custom_feed_requires_only_a_feed_definition(spark, database):
    fields = {"article_id": feeds.required("key"), "url": feeds.Field("links.self")}
    blog_feed = feeds.Feed("Blog", NEWS, "posts", fields)
    page = {
        "currency": 2,
        "posts": [{"key": "k", "links": {"self": "u"}}, {"links": {}}],
    }
    options = IngestOptions(build.lexicon(spark), feeds=[blog_feed])
    ingest_messages(database, build.messages(spark, message(1, page, "Blog")), options)
    assert sorted_tuples(
        database.news.read(), "article_id", "url", "sentiment_score"
    ) == [("k", "u", 0)]


def test_rejects_unknown_error_mode():
    with pytest.raises(ValueError):
        IngestOptions(on_error="ignore")


@pytest.mark.parametrize("on_error", [SKIP_ROW, ABORT_MESSAGE])
def test_replayed_staged_rows_are_deduplicated(spark, database, on_error):
    rows = [(1, 0, NOON, "x", "a"), (1, 1, NOON, "y", None)] * 2
    ddl = "page_id long, item_pos int, fetch_date timestamp_ntz, article_id string, url string"
    append_news(
        database,
        build.make_df(spark, ddl, rows),
        options=IngestOptions(on_error=on_error),
    )
    assert sorted_tuples(database.news.read(), "id", "article_id") == [
        (1, "x"),
        (2, "y"),
    ]
    assert database.rejects.read().isEmpty()


def staged(spark, page_id, *urls, coin=1):
    rows = [(page_id, n, coin, NOON, "id", url) for n, url in enumerate(urls)]
    return build.make_df(spark, NEWS_STAGING.ddl, rows)


def test_spark_jobs_per_batch_do_not_grow_with_batch_count(spark, database):
    def append_and_count_jobs(page_id):
        spark.sparkContext.setJobGroup(
            job_group := f"{database.path}-{page_id}", "one batch"
        )
        append_news(database, staged(spark, page_id, "old", f"u{page_id}"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    job_counts = [append_and_count_jobs(page_id) for page_id in (1, 2)]
    for _ in range(46):
        database.news.append(database.news.scan([]))
    job_counts += [append_and_count_jobs(page_id) for page_id in (49, 50)]
    assert 0 < job_counts[-1] <= job_counts[1]


def test_replay_recovers_rejects_for_new_coin_exactly_once(spark, database):
    options = IngestOptions(build.lexicon(spark))
    dated_article = article("b", pub_date="0999-01-02T03:04:05.678901Z")
    messages_df = build.messages(
        spark,
        message(
            1,
            article_page(
                "a", dated_article, "b", article(None), article("c", _id=None), coin=3
            ),
        ),
        message(2, article_page("a")),
        message(3, article_page("d", coin=4)),
        message(4, post_page(post(), coin=3), "Reddit", build.ago(microseconds=1)),
    )
    ingest_messages(database, messages_df, options)
    append_news(database, staged(spark, 1, "e", coin=3))
    database.catalog.append(build.catalog(spark, (3, "GAM", "Gamma")))
    for _ in range(2):
        replay_rejects(database, options)
    assert sorted_tuples(
        recovered_mentions(database), "msg_offset", "item_pos", "outcome", "id"
    ) == [
        (None, 0, "stored", 4),
        (1, 0, "duplicate_url", None),
        (1, 1, "stored", 2),
        (1, 2, "duplicate_url", None),
        (1, 3, "stored", 3),
        (1, 4, "missing_required", None),
        (3, 0, "unknown_coin", None),
        (4, 0, "stored", 1),
    ]
    recovered_df = (
        database.news.read()
        .filter("id = 2")
        .selectExpr("string(published_date)", "sentiment_score")
    )
    assert sorted_tuples(recovered_df) == [("0999-01-02 03:04:05.678901", tone(0.4404))]
    assert sorted_tuples(database.social.read(), "fetch_date", "score", "is_post") == [
        (build.ago(microseconds=1), None, True)
    ]
