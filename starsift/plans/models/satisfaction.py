"""Estimate how aspect sentiment affects overall guest satisfaction, by ridge logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.lookup import lookup
from starsift.sources.records import LABEL_COLUMNS
from starsift.sources.workspace import materialize

OVERALL = "OVERALL"

_INTERCEPT = ""
_WEIGHTS_SCHEMA = "term string, weight double"


def compute_dissatisfaction_odds(reviews: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return `n_reviews`, `n_dissatisfied` and `odds_ratio` for each label outside `OVERALL`.

    Uses the latest batch of each review, and only reviews with a positive or negative overall
    label. The odds ratio is the label's effect on the odds of a negative overall label, holding
    the other labels constant. The fit keeps one coefficient per distinct label.
    """
    latest_batches = reviews.groupBy("id").agg(F.max("batch_no").alias("batch_no"))
    is_polar = F.col("sentiment").isin("positive", "negative")
    is_overall = F.col("category") == OVERALL
    labelled = (
        reviews.select("id", "batch_no", *LABEL_COLUMNS).dropna().filter(is_polar)
    )
    factors = F.sort_array(
        F.collect_set(F.when(~is_overall, F.struct(*LABEL_COLUMNS)))
    ).alias("factors")
    target = (
        F.max(F.when(is_overall, F.col("sentiment") == "negative"))
        .cast("int")
        .alias("label")
    )
    examples = (
        lookup(labelled, latest_batches, "id", "batch_no")
        .groupBy("id")
        .agg(factors, target)
    )
    example_counts = materialize(
        examples.dropna().groupBy("factors", "label").agg(F.count("*").alias("n"))
    )
    return (
        example_counts.select("label", "n", F.explode("factors").alias("factor"))
        .groupBy("factor", F.to_json("factor").alias("term"))
        .agg(
            F.sum("n").alias("n_reviews"),
            F.sum(F.col("n") * F.col("label")).alias("n_dissatisfied"),
        )
        .join(_weights(example_counts, penalty), "term")
        .select(
            "factor.*",
            "n_reviews",
            "n_dissatisfied",
            F.exp("weight").alias("odds_ratio"),
        )
    )


def _weights(example_counts: DataFrame, penalty: float) -> DataFrame:
    """Fit the regression and return its coefficients as `(term, weight)`.

    The intercept is encoded as an ordinary term, so it is regularized too.
    """
    spark = example_counts.sparkSession
    n_reviews = example_counts.agg(F.sum("n")).first()[0]
    if not n_reviews:
        return spark.createDataFrame([], _WEIGHTS_SCHEMA)
    terms = F.array_append(
        F.transform("factors", lambda factor: F.to_json(factor)), _INTERCEPT
    )
    # MLlib ignores zero-variance features. An all-zero row adds variance without affecting the fit.
    zero_row = spark.range(1, numPartitions=1).select(
        F.array(), F.lit(0), F.lit(n_reviews)
    )
    examples = example_counts.select(terms.alias("terms"), "label", "n").union(zero_row)
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=2**31 - 1
    )
    vectorizer_model = vectorizer.fit(examples)
    regression = LogisticRegression(
        weightCol="n",
        regParam=penalty / (2 * n_reviews),
        fitIntercept=False,
        standardization=False,
        maxIter=2000,
        tol=1e-13,
    )
    weights = (
        regression.fit(vectorizer_model.transform(examples))
        .coefficients.toArray()
        .tolist()
    )
    return spark.createDataFrame(
        zip(vectorizer_model.vocabulary, weights), _WEIGHTS_SCHEMA
    )
