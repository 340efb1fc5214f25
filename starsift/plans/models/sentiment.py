"""Binary sentiment classification by logistic regression on hashed unigrams and bigrams."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.words import with_words
from starsift.plans.models.holdout import split
from starsift.sources.folders import publishing
from starsift.sources.tables import write_table
from starsift.sources.workspace import materialize

_N_FEATURES = 2**17


def with_features(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Replace `review` with `features`: hashed words, bigrams (to capture negation) and labels."""
    ngram = NGram(n=2, inputCol="words", outputCol="pairs")
    label_terms = (
        F.concat_ws("=", F.lit(f"#{name}"), name) for name in ("category", "aspect")
    )
    with_bigrams = ngram.transform(with_words(reviews, stopwords))
    return _hash_terms(
        with_bigrams, F.concat("words", "pairs", F.array(*label_terms))
    ).drop("words", "pairs")


def _hash_terms(df: DataFrame, terms: Column) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", terms)).drop("terms")


def fit_sentiment(labelled: DataFrame, model_path: str, penalty: float = 30.0) -> None:
    """Fit on positive and negative `with_features` rows and save to the new folder `model_path`.

    Class weights are balanced, or the model would learn to always predict "positive". One empty
    example per class is added as a prior, so that fitting succeeds even if a class is missing.
    """
    spark = labelled.sparkSession
    is_positive = F.col("is_positive")
    prior = _hash_terms(spark.range(2, numPartitions=1), F.array()).select(
        "features", F.col("id") == 1
    )
    observed = labelled.select(
        "features", (F.col("sentiment") == "positive").alias("is_positive")
    )
    training = observed.union(prior)
    n_rows, n_positive = training.agg(F.count("*"), F.count_if(is_positive)).first()
    class_size = F.when(is_positive, n_positive).otherwise(n_rows - n_positive)
    examples = training.withColumns(
        {"label": is_positive.cast("int"), "weight": n_rows / 2 / class_size}
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=penalty / n_rows,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    with publishing(spark, model_path) as staging_path:
        regression.fit(examples).save(staging_path)


def predict_sentiment(df: DataFrame, model_path: str) -> DataFrame:
    """Score the output of `with_features` with a saved model."""
    score = vector_to_array(F.col("probability"))[1]
    return (
        LogisticRegressionModel.load(model_path)
        .transform(df)
        .select(
            "line_no",
            "sentiment",
            F.when(score >= 0.5, "positive")
            .otherwise("negative")
            .alias("predicted_sentiment"),
            score.alias("positive_score"),
        )
    )


def evaluate_sentiment(
    reviews: DataFrame, stopwords: DataFrame, folder: str
) -> DataFrame:
    """Train on 80% of the reviews, then score the held-out and unlabelled rows.

    Writes `model`, `predictions` and `metrics` (the confusion matrix of the held-out rows).
    """
    featurized = materialize(with_features(reviews, stopwords))
    sentiment = F.col("sentiment")
    training, held_out = split(
        featurized.filter(sentiment.isin("positive", "negative")), 5, "id"
    )
    model_path = f"{folder}/model"
    fit_sentiment(training, model_path)
    to_score = held_out.union(featurized.filter(sentiment.isNull()))
    predictions = write_table(
        predict_sentiment(to_score, model_path), f"{folder}/predictions"
    )
    confusion = predictions.filter(sentiment.isNotNull()).groupBy(
        sentiment, "predicted_sentiment"
    )
    write_table(confusion.agg(F.count("*").alias("n_rows")), f"{folder}/metrics")
    return predictions
