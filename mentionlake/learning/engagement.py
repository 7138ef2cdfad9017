"""Predict a post's eventual score from features available at fetch time."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from mentionlake.learning.training import fit_pipeline

_LABEL_EXPR = "IF(score IS NULL, NULL, log1p(greatest(score, 0)))"

# All features are categorical (numeric inputs are binned), so each value gets its own coefficient.
_FEATURE_EXPRS = {
    "community": "lower(subreddit)",
    "account": "author",
    "coin": "crypto_id",
    "tone": "int(round(sentiment_score * 5))",
    "age": "int(log2(greatest(bigint(fetch_date - created_at), 1)))",
    "body_length": "int(log2(length(content) + 1))",
    "time_of_day": "hour(created_at) DIV 4",
}


def train_engagement(
    posts: DataFrame,
    features: int = 1 << 17,
    prior_count: float = 8.0,
    iterations: int = 30,
) -> PipelineModel:
    """Fit a ridge regression of ln(1 + score) on hashed categorical features of the scored posts.

    Feature hashing bounds the model size for any number of authors and avoids a join. Each coefficient
    is shrunk towards zero roughly as if its category had `prior_count` additional average posts.
    """
    labelled_df = posts.filter("score IS NOT NULL").selectExpr(
        "*", f"{_LABEL_EXPR} AS label"
    )
    num_rows = labelled_df.count()
    if not num_rows:
        placeholder_df = posts.sparkSession.range(1).selectExpr("0D AS label")
        labelled_df = labelled_df.unionByName(placeholder_df, allowMissingColumns=True)
    feature_sql = ", ".join(
        f"string({expr}) AS {name}" for name, expr in _FEATURE_EXPRS.items()
    )
    featurizers = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        FeatureHasher(
            inputCols=list(_FEATURE_EXPRS), outputCol="features", numFeatures=features
        ),
    ]
    regression = LinearRegression(
        regParam=prior_count / max(num_rows, 1),
        standardization=False,
        solver="l-bfgs",
        maxIter=iterations,
    )
    return fit_pipeline(featurizers, regression, labelled_df)


def predict_engagement(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Return each post's `id` with its `actual` (null if unknown) and `predicted` ln(1 + score)."""
    return model.transform(posts).selectExpr(
        "id", f"{_LABEL_EXPR} AS actual", "prediction AS predicted"
    )
