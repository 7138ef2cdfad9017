"""Queries that train models on 80% of the mentions and apply them to the held-out 20%."""

from datetime import datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from mentionlake.learning import attribution, engagement, forecast, polarity, topics
from mentionlake.learning.training import is_held_out
from mentionlake.operators.channels import select_sentiment_texts, union_channels
from mentionlake.operators.filters import filter_posts
from mentionlake.queries.defaults import AS_OF, create_scratch_table
from mentionlake.scratch import scratch_path
from mentionlake.sources.landed import LandedTables


def learn_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a classifier, then predict the polarity of held-out mentions."""
    tables = LandedTables(spark, data_dir)
    texts = select_sentiment_texts(tables.news, tables.social)
    model_path = scratch_path(spark, "model")
    polarity.train_polarity(texts.filter(~is_held_out())).save(model_path)
    predictions = polarity.predict_polarity(
        PipelineModel.load(model_path), texts.filter(is_held_out())
    )
    return predictions.select("channel", "id", "p_positive", "predicted")


def learn_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word valences from scored mentions as candidate lexicon entries."""
    tables = LandedTables(spark, data_dir)
    texts = select_sentiment_texts(tables.news, tables.social)
    return polarity.learn_valences(texts.filter(~is_held_out()), tables.lexicon)


def learn_coin_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the coin from the text of mentions that are held out or have no `crypto_id`."""
    tables = LandedTables(spark, data_dir)
    mentions = union_channels(tables.news, tables.social)
    needs_prediction = is_held_out() | isnull("crypto_id")
    model_table = create_scratch_table(spark, attribution.MODEL_SCHEMA)
    model_table.replace(
        attribution.train_attribution(mentions.filter(~needs_prediction))
    )
    return attribution.predict_attribution(
        model_table.read(), mentions.filter(needs_prediction), ["channel", "id"]
    )


def learn_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual log scores of held-out posts."""
    posts = filter_posts(LandedTables(spark, data_dir).social)
    model = engagement.train_engagement(posts.filter(~is_held_out()))
    return engagement.predict_engagement(model, posts.filter(is_held_out()))


def forecast_mentions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backtest the forecast of daily post counts per coin on the seven full days before `as_of`."""
    tables = LandedTables(spark, data_dir)
    forecast_start = as_of.date() - timedelta(days=7)
    return forecast.forecast_mentions(tables.catalog, tables.social, forecast_start)


def headline_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a topic model and assign each headline to one of its twelve topics."""
    news = LandedTables(spark, data_dir).news
    return topics.assign_topics(topics.train_topics(news), news)
