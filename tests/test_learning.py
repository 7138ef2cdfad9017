"""Tests for model accuracy on held-out data and behaviour on edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import correlation, fmean

import pytest
import regex

from mentionlake.learning import attribution, engagement, forecast, polarity, topics
from mentionlake.queries import models
from tests import build
from tests.build import ago, tone
from tests.compare import read_rows, sorted_tuples


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def mentions(folder):
    tables = {
        channel: read_rows(folder, f"{channel}_mentions")
        for channel in ("news", "social")
    }
    return {
        (channel, row["id"]): row for channel, rows in tables.items() for row in rows
    }


def terms(*texts):
    return [
        term.lower()
        for text in texts
        for term in regex.findall(r"[\p{L}\p{N}]+", text or "")
    ]


def test_polarity_meets_balanced_accuracy_threshold(spark, folder, mentions):
    rows = models.learn_sentiment(spark, str(folder)).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        key for key in mentions if key[1] % 5 == 0
    )
    correct_by_class = defaultdict(list)
    for channel, mention_id, p_positive, predicted in rows:
        assert 0 <= p_positive <= 1 and (predicted == "positive") == (p_positive >= 0.5)
        if (score := mentions[channel, mention_id]["sentiment_score"]) is not None:
            correct_by_class[score >= 0].append((p_positive >= 0.5) == (score >= 0))
    assert fmean(map(fmean, correct_by_class.values())) >= 0.78


def test_learned_valences_predict_held_out_scores(spark, folder, mentions):
    learned_lexicon = {
        row.term: row for row in models.learn_lexicon(spark, str(folder)).collect()
    }
    doc_freq, valence_sums, scores = Counter(), [], []
    for (channel, mention_id), row in mentions.items():
        if row["sentiment_score"] is None:
            continue
        doc_terms = set(
            terms(row["headline"])
            if channel == "news"
            else terms(row["title"], row["content"])
        )
        if mention_id % 5:
            doc_freq.update(doc_terms)
        else:
            valence_sums.append(
                sum(
                    learned_lexicon[term].valence
                    for term in doc_terms & learned_lexicon.keys()
                )
            )
            scores.append(float(row["sentiment_score"]))
    known_tokens = {row["token"] for row in read_rows(folder, "sentiment_lexicon")}
    assert {term: row[1:3] for term, row in learned_lexicon.items()} == {
        term: (count, term in known_tokens)
        for term, count in doc_freq.items()
        if count >= 20
    }
    assert correlation(valence_sums, scores) >= 0.8


def test_coin_attribution_meets_accuracy_threshold(spark, folder, mentions):
    rows = models.learn_coin_attribution(spark, str(folder)).collect()
    labels = {key: row["crypto_id"] for key, row in mentions.items()}
    expected_keys = [
        key for key, coin in labels.items() if key[1] % 5 == 0 or coin is None
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected_keys)
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert (
        fmean(row.predicted_id == labels[row[:2]] for row in rows if labels[row[:2]])
        >= 0.8
    )


def test_engagement_outperforms_mean_baseline(spark, folder, mentions):
    posts = [row for row in mentions.values() if row.get("is_post")]
    targets = {
        row["id"]: math.log1p(max(row["score"], 0))
        for row in posts
        if row["score"] is not None
    }
    train_mean = fmean(target for post_id, target in targets.items() if post_id % 5)
    rows = models.learn_engagement(spark, str(folder)).collect()
    assert sorted(row.id for row in rows) == sorted(
        p["id"] for p in posts if p["id"] % 5 == 0
    )
    assert all(math.isfinite(row.predicted) for row in rows)
    assert [row.actual for row in rows] == pytest.approx(
        [targets.get(row.id) for row in rows]
    )
    labelled_rows = [row for row in rows if row.actual is not None]
    model_error = math.hypot(*(row.actual - row.predicted for row in labelled_rows))
    assert model_error <= 0.85 * math.hypot(
        *(row.actual - train_mean for row in labelled_rows)
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, folder, mentions):
    counts = Counter(
        (row["crypto_id"], row["fetch_date"].date())
        for key, row in mentions.items()
        if key[0] == "social"
    )
    rows = models.forecast_mentions(spark, str(folder)).collect()
    assert len(rows) == 7 * len(read_rows(folder, "cryptocurrencies"))
    model_error = sum(
        abs(counts[coin, day] - predicted) for coin, day, predicted in rows
    )
    baseline_error = sum(
        abs(counts[coin, day] - counts[coin, day - timedelta(days=7)])
        for coin, day, _ in rows
    )
    assert model_error <= 0.85 * baseline_error


def test_topics_are_cohesive_and_non_empty(spark, folder, mentions):
    rows = models.headline_topics(spark, str(folder)).collect()
    terms_by_id = {
        key[1]: terms(row["headline"])
        for key, row in mentions.items()
        if key[0] == "news"
    }
    assert sorted(row.id for row in rows) == sorted(
        news_id for news_id in terms_by_id if terms_by_id[news_id]
    )
    topic_vectors = defaultdict(Counter)
    corpus_vector = Counter()
    topic_by_terms = {}
    for news_id, topic in rows:
        distinct_terms = set(terms_by_id[news_id])
        vector = dict.fromkeys(distinct_terms, len(distinct_terms) ** -0.5)
        topic_vectors[topic].update(vector)
        corpus_vector.update(vector)
        assert topic_by_terms.setdefault(tuple(terms_by_id[news_id]), topic) == topic
    topic_sizes = Counter(row.topic_no for row in rows)
    assert (
        sorted(topic_sizes) == list(range(12))
        and max(topic_sizes.values()) <= len(rows) / 2
    )
    cohesion = sum(math.hypot(*vector.values()) for vector in topic_vectors.values())
    assert cohesion >= 1.5 * math.hypot(*corpus_vector.values())


@pytest.mark.parametrize("scores", [[], [0.5, 0.1]])
def test_polarity_handles_missing_classes(spark, scores):
    ddl = "text string, sentiment_score decimal(5,4)"
    train_df = build.make_df(spark, ddl, [("fine", tone(score)) for score in scores])
    model = polarity.train_polarity(train_df, features=64, iterations=3)
    (row,) = polarity.predict_polarity(
        model, build.make_df(spark, ddl, [("unseen",)])
    ).collect()
    assert 0 <= row.p_positive <= 1


def test_attribution_falls_back_to_majority_class(spark):
    train_df = build.social(
        spark, *[{"crypto_id": 7}] * 3, *[{"crypto_id": 8, "title": "Beta"}] * 2
    )
    test_df = build.social(spark, {}, {"title": "unheard of"}, {"title": "BETA!"})
    predictions_df = attribution.predict_attribution(
        attribution.train_attribution(train_df), test_df, ["id"]
    )
    assert sorted_tuples(predictions_df, "id", "predicted_id") == [
        (1, 7),
        (2, 7),
        (3, 8),
    ]


@pytest.mark.parametrize("training", [[], [{"score": 5}]])
def test_engagement_handles_small_training_set_without_target_leakage(spark, training):
    model = engagement.train_engagement(build.social(spark, *training), features=64)
    posts_df = build.social(spark, {"score": 9000, "comment_count": 900}, {"score": -4})
    first, second = (
        engagement.predict_engagement(model, posts_df).orderBy("id").collect()
    )
    assert math.isfinite(first.predicted) and first.predicted == second.predicted
    assert second.actual == 0


def test_forecast_ignores_spikes_and_future_data(spark):
    baseline_posts = [
        {"fetch_date": ago(days=age)} for age in range(1, 15) for _ in range(4)
    ]
    other_coin_posts = [
        {"fetch_date": ago(days=age), "crypto_id": 2} for age in range(1, 15)
    ] * 200
    spike_posts = [{"fetch_date": ago(days=age)} for age in (3, 0, -1)] * 60
    posts_df = build.social(spark, *baseline_posts, *other_coin_posts, *spike_posts)
    coins_df = build.catalog(
        spark, (1, "A", "Alpha"), (2, "B", "Beta"), (3, "G", "Gamma")
    )
    forecast_df = forecast.forecast_mentions(
        coins_df, posts_df, date(2024, 1, 31), days=1
    )
    assert sorted_tuples(
        forecast_df.filter("crypto_id <> 2"), "crypto_id", "predicted"
    ) == [(1, 4), (3, 0)]


@pytest.mark.parametrize("headlines", [[None, "?!"], ["Same, same", "same same"]])
def test_topic_model_handles_fewer_headlines_than_topics(spark, headlines):
    news_df = build.news(spark, *({"headline": headline} for headline in headlines))
    assignments_df = topics.assign_topics(topics.train_topics(news_df), news_df)
    assert sorted_tuples(assignments_df, "topic_no") == [
        (0,) for headline in headlines if terms(headline)
    ]


def test_forecast_uses_full_history(spark):
    posts = [
        {"fetch_date": ago(days=age)}
        for age in range(1, 113)
        for _ in range(40 if age > 56 else 2)
    ]
    coin_df = build.catalog(spark, (1, "A", "Alpha"))
    # The older half is clipped to 21 + 3 * sqrt(22) and has 13.6% of the weight, raising the level from 2 to 6.5.
    assert (
        forecast.forecast_mentions(
            coin_df, build.social(spark, *posts), date(2024, 1, 31), 1
        )
        .first()
        .predicted
        == 6
    )


def test_topics_do_not_depend_on_partitioning(spark, folder):
    news_df = spark.read.parquet(str(folder / "news_mentions.parquet"))
    first, second = (
        topics.assign_topics(topics.train_topics(df), news_df)
        for df in (news_df, news_df.repartition(7))
    )
    assert sorted_tuples(first) == sorted_tuples(second)
