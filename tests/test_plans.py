"""Tests for the physical plan properties that keep reports fast on large tables."""

import re

import pytest
from pyspark.sql.functions import lit

from mentionlake.operators.constraints import check_foreign_key
from mentionlake.operators.dedup import get_new_mentions
from mentionlake.operators.sentiment import score_sentiment
from mentionlake.queries import all_queries
from mentionlake.schemas import STAGED_KEY
from mentionlake.sources.landed import LandedTables

PANELS = "totals top_post top_movers news_counts media_sentiments social_series summary".split()
REPORTS = """
    window_metrics_corrected daily_coin_series coverage_gaps mention_rollup fetch_lag detect_coins
    news_social_lead_lag score_sentiment normalize_reddit crawl_retry_list approx_audience_overlap
""".split()


@pytest.fixture
def explain(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan(spark, data_root, explain):
    return lambda name: explain(all_queries()[name](spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize("name", PANELS + REPORTS)
def test_plan_has_no_cross_joins_or_python_execution(plan, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow|ExistingRDD", plan(name)
    )


@pytest.mark.parametrize("name", PANELS)
def test_panels_prune_text_columns(plan, name):
    columns_read = " ".join(re.findall("ReadSchema: .*", plan(name)))
    assert columns_read and not re.search("content|title|headline", columns_read)


@pytest.mark.parametrize(
    "name", ["totals", "top_movers", "news_counts", "window_metrics"]
)
def test_time_filters_are_pushed_down(plan, name):
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(fetch_date", plan(name))


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("top_post")
    assert re.search(r"row_number\(\), 3, Partial", plan("top_posts_per_coin"))


@pytest.mark.parametrize("name", ["decode_messages", "normalize_nyt", "feed_health"])
def test_json_payload_is_parsed_once(plan, name):
    assert plan(name).count("parseJson") == 1


def test_scoring_tokenizes_once_and_shuffles_once(plan):
    scoring_plan = plan("score_sentiment")
    assert len(re.findall(r"\) Exchange", scoring_plan)) == 1
    assert scoring_plan.count("regexp_extract_all") <= 2


def test_stored_urls_are_filtered_by_batch_before_shuffle(spark, data_root, explain):
    tables = LandedTables(spark, str(data_root / "sf0.001"))
    plan_tree = explain(
        get_new_mentions(tables.social_staging, tables.social, STAGED_KEY)
    ).split("\n\n")[0]
    stored_side = plan_tree.rpartition("BroadcastHashJoin")[2].partition(
        "BroadcastExchange"
    )[0]
    assert "Scan parquet" in stored_side and "Exchange" not in stored_side


def test_small_in_memory_lexicon_is_broadcast(spark, explain):
    lexicon_df = spark.createDataFrame(
        [("good", "word", 2.0)], "token string, kind string, valence double"
    )
    scoring_plan = explain(
        score_sentiment(spark.range(9), lit("so good"), lexicon_df, ["id"])
    )
    assert "BroadcastHashJoin" in scoring_plan and "SortMergeJoin" not in scoring_plan
