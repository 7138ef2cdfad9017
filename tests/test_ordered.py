"""Tests comparing the skew-resistant operators with brute-force reference implementations."""

import math
import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from mentionlake.operators.ordered import as_of_join, assign_ids, add_running_aggregates
from mentionlake.operators.percentiles import exact_percentiles
from mentionlake.operators.sessions import aggregate_time_slots, label_sessions
from mentionlake.queries import reports
from tests.build import NOON, make_df, tone
from tests.compare import assert_same_rows, read_rows, sorted_tuples


def skewed_rows(count=400):
    """Return shuffled `(key, turn, value)` rows, skewed towards key 1, with some null values."""
    rng = random.Random(count)
    values = [None, *range(-20, 20)]
    rows = [
        (rng.choice([0, 1, 1, 1, 1, 2, 3]), n, rng.choice(values)) for n in range(count)
    ]
    return rng.sample(rows, count)


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_ids_are_consecutive_in_sort_order(spark):
    rows = skewed_rows()
    result_df = assign_ids(
        make_df(spark, "key int, turn int, value int", rows), ["key", "turn"], 2**40
    )
    assert sorted_tuples(result_df) == [
        (*row, 2**40 + n) for n, row in enumerate(sorted(rows))
    ]
    assert assign_ids(make_df(spark, "turn int", []), ["turn"]).isEmpty()


def test_running_aggregates_carry_over_between_blocks(spark):
    rows, expected = skewed_rows(), []
    for key, seq, value in rows:
        preceding_values = [
            v for k, s, v in rows if k == key and s < seq and v is not None
        ]
        expected.append(
            (
                key,
                seq,
                value,
                sum(preceding_values),
                max(preceding_values, default=None),
            )
        )
    result_df = add_running_aggregates(
        make_df(spark, "key int, turn int, value int", rows),
        ["key"],
        ["turn"],
        sums={"total": "value"},
        maxima={"best": "value"},
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("allow_equal", [True, False])
def test_as_of_join(spark, allow_equal):
    probes = [(key, seq // 9, seq) for key, seq, _ in skewed_rows(200)]
    events = [(key, seq // 3, seq) for key, seq, _ in skewed_rows(60)]
    joined_df = as_of_join(
        make_df(spark, "key int, time int, probe int", probes),
        make_df(spark, "key int, time int, event int", events),
        "key",
        "time",
        allow_equal,
    )

    def get_latest_event(key, time):
        return max(
            (e[1:] for e in events if e[0] == key and e[1] < time + allow_equal),
            default=None,
        )

    assert_same_rows(
        joined_df, [(*probe, get_latest_event(*probe[:2])) for probe in probes]
    )


@pytest.mark.parametrize("bucket_width", [0.5, 7, 1000])
def test_exact_percentiles(spark, bucket_width):
    rows = [*skewed_rows(), (9, 0, 5)]
    percentiles = {"low": 1, "p50": 50, "p95": 95, "top": 100}
    expected = []
    for key in {row[0] for row in rows}:
        values = sorted(v for k, _, v in rows if k == key and v is not None)
        ranks = (
            math.ceil(percentile * len(values) / 100)
            for percentile in percentiles.values()
        )
        expected.append((key, *(values[rank - 1] for rank in ranks)))
    input_df = make_df(spark, "key int, turn int, value int", rows)
    assert_same_rows(
        exact_percentiles(input_df, ["key"], "value", percentiles, bucket_width),
        expected,
    )


def test_session_continues_at_exact_gap_boundary(spark):
    gap = timedelta(minutes=10)
    epsilon = timedelta(microseconds=1)
    times = [NOON - epsilon, NOON + gap - epsilon, NOON + 2 * gap, NOON + 2 * gap]
    events_df = make_df(spark, "time timestamp_ntz", [(time,) for time in times])
    sessions_df = label_sessions(
        aggregate_time_slots(events_df, [], "time", gap), [], gap
    )
    assert sorted_tuples(sessions_df, "session_start") == [
        (times[0],),
        (times[0],),
        (times[2],),
    ]


def reference_sentiment_index(articles, posts, decay):
    scored_mentions = sorted(
        (
            row["crypto_id"],
            row["fetch_date"],
            channel,
            row["id"],
            float(row["sentiment_score"]),
        )
        for channel, rows in enumerate((articles, posts))
        for row in rows
        if row["crypto_id"] is not None and row["sentiment_score"] is not None
    )
    index_by_coin = {}
    for (coin, day), rows in groupby(
        scored_mentions, lambda row: (row[0], row[1].date())
    ):
        values = []
        for *_, score in rows:
            index_by_coin[coin] = decay * index_by_coin.get(coin, 50) + (1 - decay) * (
                50 + 50 * score
            )
            values.append(index_by_coin[coin])
        yield coin, day, len(values), values[-1], min(values), max(values)


def test_smoothed_sentiment_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.01"
    mention_tables = (
        read_rows(data_dir, table) for table in ("news_mentions", "social_mentions")
    )
    assert_same_rows(
        reports.smoothed_sentiment(spark, str(data_dir)),
        reference_sentiment_index(*mention_tables, 0.95),
    )
