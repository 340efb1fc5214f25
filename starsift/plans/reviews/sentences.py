"""Sentence-level labeling: assign each sentence the most likely of its review's labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.operators.lookup import get_latest_non_null, lookup
from starsift.operators.words import with_words
from starsift.sources.records import LABEL_COLUMNS
from starsift.sources.workspace import materialize

_SENTENCE_KEYS = ["id", "sentence_no"]
_LABEL_KEYS = ["field", "value"]


def label_sentences(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return `(id, sentence_no, sentence, category, aspect, sentiment)` per sentence with words.

    A smoothed word distribution is estimated for each category, aspect and sentiment. Candidate
    labels are the fully non-null labels of the review's latest text. Each sentence is assigned the
    one whose three distributions maximize the likelihood of its words; ties go to the lowest label.
    """
    texts = materialize(get_latest_non_null(reviews, "id", "review"))
    latest = lookup(
        reviews.select("id", "review", *LABEL_COLUMNS).dropna(), texts, "id", "review"
    )
    labels = materialize(
        latest.select("id", F.struct(*LABEL_COLUMNS).alias("label")).distinct()
    )
    sentences = materialize(
        _split_sentences(texts.join(labels, "id", "left_semi"), stopwords)
    )

    label_fields = labels.select(
        "*", F.posexplode(F.array("label.*")).alias(*_LABEL_KEYS)
    )
    label_values = materialize(label_fields.select("id", *_LABEL_KEYS).distinct())
    tokens = lookup(
        sentences.select(*_SENTENCE_KEYS, F.explode("words").alias("word")),
        label_values,
        "id",
    )
    grouped_weights = lookup(tokens, _weights(tokens), *_LABEL_KEYS, "word").groupBy(
        *_SENTENCE_KEYS, *_LABEL_KEYS
    )
    best_labels = (
        grouped_weights.agg(F.sum("weight").alias("score"))
        .join(label_fields, ["id", *_LABEL_KEYS])
        .groupBy(*_SENTENCE_KEYS, "label")
        .agg(F.round(F.sum("score"), 6).alias("score"))
        .groupBy(*_SENTENCE_KEYS)
        .agg(F.min_by("label", F.struct(-F.col("score"), "label")).alias("label"))
    )
    return sentences.join(best_labels, _SENTENCE_KEYS).select(
        *_SENTENCE_KEYS, "sentence", "label.*"
    )


def _split_sentences(texts: DataFrame, stopwords: DataFrame) -> DataFrame:
    sentences = texts.select(
        "id", F.posexplode(F.split("review", "[.!?\n]")).alias("position", "review")
    )
    tokenized = with_words(sentences.withColumn("sentence", F.col("review")), stopwords)
    sentence_no = F.row_number().over(Window.partitionBy("id").orderBy("position"))
    return tokenized.filter(F.size("words") > 0).withColumn("sentence_no", sentence_no)


def _weights(tokens: DataFrame) -> DataFrame:
    """Return `(field, value, word, weight)`: word log probabilities with Laplace smoothing."""
    counts = materialize(tokens.groupBy(*_LABEL_KEYS, "word").count())
    totals = materialize(
        counts.groupBy(*_LABEL_KEYS).agg(F.sum("count").alias("total"))
    )
    vocab_size = counts.select("word").distinct().count()
    weight = F.log((F.col("count") + 1) / (F.col("total") + vocab_size)).alias("weight")
    return materialize(
        lookup(counts, totals, *_LABEL_KEYS).select(*_LABEL_KEYS, "word", weight)
    )
