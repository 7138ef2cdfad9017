"""Train a polarity classifier and estimate lexicon valences from the stored sentiment scores."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, expr, isnotnull

from mentionlake.functions.measures import mean_sentiment
from mentionlake.functions.text import TERM_PATTERN, extract_lowercase_terms
from mentionlake.learning.training import fit_pipeline


def train_polarity(
    texts: DataFrame, features: int = 1 << 17, iterations: int = 20
) -> PipelineModel:
    """Fit a logistic regression on the unigrams and bigrams of `text` to predict the sign of its score.

    Classes are weighted to correct for imbalance. The pipeline includes its tokenizer, so a saved
    model only needs a `text` column.
    """
    labelled_df = texts.filter("sentiment_score IS NOT NULL").selectExpr(
        "text", "double(sentiment_score >= 0) AS label"
    )
    num_rows, num_positive = labelled_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    class_weight_expr = f"try_divide({num_rows / 2}D, IF(label = 1, {num_positive}, {num_rows - num_positive}))"
    # Add one empty text per class so the fit is defined even if a class is missing or the input is empty.
    placeholder_df = texts.sparkSession.range(2, numPartitions=1).selectExpr(
        "''", "double(id)", "1D"
    )
    featurizers = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=TERM_PATTERN, gaps=False
        ),
        NGram(inputCol="words", outputCol="pairs", n=2),
        SQLTransformer(
            statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"
        ),
        HashingTF(
            inputCol="grams", outputCol="features", numFeatures=features, binary=True
        ),
    ]
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (num_rows + 2),
        standardization=False,
        maxIter=iterations,
    )
    train_df = labelled_df.withColumn("weight", expr(class_weight_expr)).union(
        placeholder_df
    )
    return fit_pipeline(featurizers, regression, train_df)


def predict_polarity(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Add the probability `p_positive` and the `predicted` label ('positive' or 'negative')."""
    scored_df = model.transform(texts).withColumn(
        "p_positive", vector_to_array("probability")[1]
    )
    return scored_df.selectExpr(
        *texts.columns,
        "p_positive",
        "IF(p_positive >= 0.5, 'positive', 'negative') AS predicted",
    )


def learn_valences(
    texts: DataFrame, lexicon: DataFrame, min_support: int = 20, prior_count: int = 10
) -> DataFrame:
    """Estimate a `valence` for each term in at least `min_support` scored texts, and flag those in the lexicon.

    The valence is the mean score of texts containing the term minus the global mean, shrunk towards zero
    as if `prior_count` average texts also contained it. Uses one aggregation for any vocabulary size.
    """
    scored_df = texts.filter("sentiment_score IS NOT NULL")
    global_mean = scored_df.agg(mean_sentiment()).scalar()
    term_stats = (
        scored_df.select(
            "sentiment_score",
            explode(array_distinct(extract_lowercase_terms("text"))).alias("term"),
        )
        .groupBy("term")
        .agg(expr("count(*) AS support"), expr("double(sum(sentiment_score)) AS total"))
        .filter(f"support >= {int(min_support)}")
    )
    valence = (col("total") - col("support") * global_mean) / (
        col("support") + prior_count
    )
    return term_stats.join(
        lexicon.select("token"), expr("term = token"), "left"
    ).select(
        "term",
        "support",
        isnotnull("token").alias("in_lexicon"),
        valence.alias("valence"),
    )
