"""Tests for the sentiment scoring rules. The edge-case texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import col
from mentionlake.operators.sentiment import CORE_RULES, score_sentiment
from mentionlake.queries.reports import score_informal_posts, score_sentiment_full
from mentionlake.sources.lexicon import read_lexicon
from tests import build
from tests.compare import sorted_tuples


def scores(spark, texts, rules=CORE_RULES):
    input_df = build.make_df(spark, "id int, text string", enumerate(texts))
    scored_df = score_sentiment(
        input_df, col("text"), build.lexicon(spark), ["id"], rules
    )
    assert [text for _, text in sorted_tuples(scored_df, "id", "text")] == list(texts)
    return [
        float(score) for _, score in sorted_tuples(scored_df, "id", "sentiment_score")
    ]


def test_scores_match_hand_computed_values(spark):
    cases = {
        None: 0.0,
        "": 0.0,
        "nothing here!!!": 0.0,
        "The book was good.": 0.4404,
        "very good": 0.4927,
        "not good": -0.3412,
        "GOOD": 0.4404,
        "it is GOOD": 0.5622,
        "good but bad": -0.5859,
        "good!!!!!!": 0.6209,
    }
    assert scores(spark, list(cases)) == list(cases.values())


def test_long_text_is_not_truncated(spark):
    assert scores(spark, ["filler " * 100_000 + "not good"]) == [-0.3412]


def test_read_lexicon_parses_tsv(spark, tmp_path):
    lines = [
        "token\tkind\tvalence",
        "Good\tword\t1.5",
        "very\tbooster",
        '":(\t-1.9\t0.9\t[-2, -1]',
    ]
    (tmp_path / "words.tsv").write_text("\n".join([*lines, "good\t0.5", ""]))
    assert sorted_tuples(read_lexicon(spark, str(tmp_path / "words.tsv"))) == [
        ('":(', "word", -1.9),
        ("good", "word", 1.5),
        ("very", "booster", 0.0),
    ]
