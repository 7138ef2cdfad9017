"""Shared training utilities: the holdout split and pipeline fitting with cached features."""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

HOLDOUT_EVERY = 5


def is_held_out() -> Column:
    """Return a predicate for the 20% of mentions held out from training. The split is stable as tables grow."""
    return expr(f"id % {HOLDOUT_EVERY} = 0")


def fit_pipeline(
    featurizers: Sequence[Transformer], estimator: Estimator, df: DataFrame
) -> PipelineModel:
    """Like `Pipeline.fit`, but cache the features so the estimator does not recompute them on each pass."""
    featurized_df = PipelineModel(list(featurizers)).transform(df)
    train_cols = [
        name
        for name in ("features", "label", "weight")
        if name in featurized_df.columns
    ]
    train_df = featurized_df.select(*train_cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return PipelineModel([*featurizers, estimator.fit(train_df)])
    finally:
        train_df.unpersist()
