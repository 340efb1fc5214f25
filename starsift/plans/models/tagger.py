"""Multi-label classification of reviews into aspects and categories, using only their text.

Each tag has its own Bernoulli naive Bayes model over the words significantly associated with it.
All are fitted from one word-by-tag count, whereas iterative models would need many passes per tag.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.lookup import lookup
from starsift.operators.words import documents
from starsift.plans.models.holdout import split
from starsift.sources.folders import publishing
from starsift.sources.tables import write_table
from starsift.sources.workspace import materialize

_KINDS = ("aspect", "category")


def build_tagged_documents(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return `(id, words, tags)`: each review's distinct words and the labels from all its rows."""
    tags = (
        reviews.unpivot("id", list(_KINDS), "tag_kind", "tag_name")
        .dropna()
        .groupBy("id")
        .agg(F.collect_set(F.struct("tag_kind", "tag_name")).alias("tags"))
    )
    texts = documents(reviews, stopwords).withColumn("words", F.array_distinct("words"))
    return texts.join(tags, "id", "left")


def fit_tagger(
    tagged_docs: DataFrame,
    model_path: str,
    min_percent: int = 1,
    min_z: float = 4.0,
    smoothing: float = 5.0,
) -> None:
    """Fit one model per tag and save them to the new folder `model_path`.

    Only tags on at least `min_percent` percent of the documents are fitted. A word is selected as a
    feature for a tag if their co-occurrence count has an absolute z-score of at least `min_z`.
    """
    n_documents = tagged_docs.count()
    n_tag = F.col("n_tag")
    n_word = F.col("n_word")
    n_both = F.col("n_both")
    doc_tags = tagged_docs.select("words", F.explode("tags").alias("tag"))
    tag_counts = materialize(
        doc_tags.groupBy("tag")
        .agg(F.count("*").alias("n_tag"))
        .filter(100 * n_tag >= min_percent * n_documents)
    )
    word_counts = (
        tagged_docs.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    co_occurrences = materialize(
        doc_tags.select("tag", F.explode("words").alias("word"))
        .groupBy("tag", "word")
        .agg(F.count("*").alias("n_both"))
    )
    counts = lookup(co_occurrences, tag_counts, "tag").join(
        word_counts.toDF("word", "n_word"), "word"
    )

    prior = (n_tag + 0.5) / (n_documents + 1)

    def estimate_probability(
        successes: Column, trials: Column, class_prior: Column
    ) -> Column:
        return (successes + smoothing * class_prior) / (
            trials + 2 * smoothing * class_prior
        )

    p_given_tag = estimate_probability(n_both, n_tag, prior)
    p_given_no_tag = estimate_probability(
        n_word - n_both, n_documents - n_tag, 1 - prior
    )
    absent_log_ratio = F.log((1 - p_given_tag) / (1 - p_given_no_tag))
    z_score = (n_both - n_word * prior) / F.sqrt(n_word * prior * (1 - prior))
    features = materialize(
        counts.filter(F.abs(z_score) >= min_z).withColumns(
            {
                "weight": F.log(p_given_tag / p_given_no_tag) - absent_log_ratio,
                "absent": absent_log_ratio,
            }
        )
    )
    intercepts = tag_counts.join(
        features.groupBy("tag").agg(F.sum("absent").alias("absent")), "tag", "left"
    )
    log_odds = F.log(prior / (1 - prior)) + F.zeroifnull("absent")
    weights = F.collect_list(F.struct("tag", "weight")).alias("weights")
    with publishing(tagged_docs.sparkSession, model_path) as staging_path:
        features.groupBy("word").agg(weights).write.parquet(f"{staging_path}/words")
        intercepts.withColumn("weight", log_odds).agg(weights).write.parquet(
            f"{staging_path}/intercepts"
        )


def predict_tags(texts: DataFrame, model_path: str) -> DataFrame:
    """Return `(id, tag, is_predicted)` for each `(id, words)` row and each tag in a saved model."""
    reader = texts.sparkSession.read
    words = texts.select("id", F.explode(F.array_distinct("words")).alias("word"))
    word_weights = lookup(words, reader.parquet(f"{model_path}/words"), "word").select(
        "id", "weights"
    )
    intercepts = texts.select(
        "id", reader.parquet(f"{model_path}/intercepts").scalar().alias("weights")
    )
    return (
        word_weights.union(intercepts)
        .select("id", F.inline("weights"))
        .groupBy("id", "tag")
        .agg((F.round(F.sum("weight"), 9) > 0).alias("is_predicted"))
    )


def evaluate_tagger(reviews: DataFrame, stopwords: DataFrame, folder: str) -> DataFrame:
    """Train on 80% of the reviews and write `model`, held-out `predictions` and `metrics`."""
    training, held_out = split(
        materialize(build_tagged_documents(reviews, stopwords)), 5, "id"
    )
    model_path = f"{folder}/model"
    fit_tagger(training, model_path)
    is_labelled = (
        F.array_contains("tags", F.col("tag")).eqNullSafe(True).alias("is_labelled")
    )
    scored = predict_tags(held_out, model_path).join(held_out, "id")
    predictions = write_table(
        scored.select("id", "tag.*", is_labelled, "is_predicted"),
        f"{folder}/predictions",
    )
    n_true_positives = F.count_if(F.col("is_labelled") & F.col("is_predicted"))
    metrics = predictions.groupBy("tag_kind", "tag_name").agg(
        F.try_divide(n_true_positives, F.count_if("is_predicted")).alias("precision"),
        F.try_divide(n_true_positives, F.count_if("is_labelled")).alias("recall"),
    )
    write_table(metrics, f"{folder}/metrics")
    return predictions
