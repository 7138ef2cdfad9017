"""Grouping headlines into topics."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mentionlake.functions.text import TERM_PATTERN, extract_lowercase_terms

# Beyond so many, the number of partitions and their size grow alike.
_HEADLINES_PER_PARTITION = 1000


def _tokenize_headlines(news: DataFrame) -> DataFrame:
    with_terms = news.filter(col("headline").rlike(TERM_PATTERN))
    return with_terms.select("id", extract_lowercase_terms("headline").alias("terms"))


def train_topics(
    news: DataFrame,
    topics: int = 12,
    features: int = 1 << 14,
    iterations: int = 15,
    seed: int = 1,
) -> PipelineModel:
    """Cluster the headlines' sets of terms by cosine similarity (spherical k-means).

    The random start draws from each partition in turn, so the headlines are first laid out by their ids.
    The topics then depend on the rows and the seed, and not on the files or the cluster.
    """
    # A headline of one empty term keeps the fit defined when there are no others.
    anchor = news.sparkSession.range(1, numPartitions=1).selectExpr(
        "id", "array('') AS terms"
    )
    stages = [
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=features, binary=True
        ),
        KMeans(
            k=topics,
            distanceMeasure="cosine",
            maxIter=iterations,
            seed=seed,
            predictionCol="topic_no",
        ),
    ]
    headlines = _tokenize_headlines(news)
    partitions = math.ceil(math.sqrt(headlines.count() / _HEADLINES_PER_PARTITION))
    laid_out = (
        headlines.repartition(partitions, "id").sortWithinPartitions("id", "terms")
        if partitions
        else anchor
    )
    return Pipeline(stages=stages).fit(laid_out)


def assign_topics(model: PipelineModel, news: DataFrame) -> DataFrame:
    """`id` and `topic_no` of every article whose headline has a term."""
    return model.transform(_tokenize_headlines(news)).select("id", "topic_no")
