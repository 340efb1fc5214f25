"""Sentiment metrics counted per review, so that text length does not affect the results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.numbers import sum_if
from starsift.sources.workspace import materialize

# The order must match Spark's grouping_id() over category and aspect.
_GROUPING_SETS = {
    "both": ["category", "aspect"],
    "category": ["category"],
    "aspect": ["aspect"],
    "total": [],
}


def _sentiment_flag_aggs() -> list[Column]:
    """Build aggregates that flag whether a group has any `positive` and any `negative` rows."""
    sentiment = F.col("sentiment")
    return [
        F.bool_or(sentiment.eqNullSafe(name)).alias(name)
        for name in ("positive", "negative")
    ]


def build_scorecard(reviews: DataFrame) -> DataFrame:
    """Compute row counts, review counts and net score by category and aspect.

    Includes subtotals by category and by aspect, and a grand total.
    """
    grain = F.lit(list(_GROUPING_SETS))[F.grouping_id().cast("int")]
    per_review = reviews.groupingSets(
        [["id", *label_cols] for label_cols in _GROUPING_SETS.values()],
        "id",
        "category",
        "aspect",
    ).agg(grain.alias("grain"), F.count("*").alias("n_rows"), *_sentiment_flag_aggs())
    is_positive, is_negative = (
        F.col("id").isNotNull() & F.col(flag) for flag in ("positive", "negative")
    )
    net_score = F.try_divide(F.col("n_positive") - F.col("n_negative"), "n_reviews")
    return (
        per_review.groupBy("grain", "category", "aspect")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("id").alias("n_reviews"),
            F.count_if(is_positive).alias("n_positive"),
            F.count_if(is_negative).alias("n_negative"),
            F.count_if(is_positive & is_negative).alias("n_mixed"),
        )
        .withColumn("net_score", net_score)
    )


def compute_co_mentions(reviews: DataFrame) -> DataFrame:
    """Compute count, lift and sentiment counts for each pair of aspects co-occurring in a review.

    Each review is reduced to a pattern of aspects and sentiment flags, whose cardinality is bounded
    by the label set. Reviews are counted per pattern, so aspect pairs are generated once per
    pattern instead of once per review.
    """
    pattern_counts = materialize(
        reviews.dropna(subset=["id", "aspect"])
        .groupBy("id", "aspect")
        .agg(*_sentiment_flag_aggs())
        .groupBy("id")
        .agg(
            F.collect_list(F.struct("aspect", "positive", "negative")).alias("pattern")
        )
        .groupBy(F.sort_array("pattern").alias("pattern"))
        .agg(F.count("*").alias("n"))
    )
    n, a, b = F.col("n"), F.col("a"), F.col("b")
    mentions = pattern_counts.select(
        "*", F.posexplode("pattern").alias("position", "a")
    )
    subsequent_mentions = F.slice("pattern", F.col("position") + 2, F.size("pattern"))
    has_opposite_sentiment = (a["positive"] & b["negative"]) | (
        a["negative"] & b["positive"]
    )
    pair_counts = (
        mentions.withColumn("b", F.explode(subsequent_mentions))
        .groupBy(a["aspect"].alias("aspect_a"), b["aspect"].alias("aspect_b"))
        .agg(
            F.sum(n).alias("n_both"),
            sum_if(a["negative"] & b["negative"], n).alias("n_both_negative"),
            sum_if(has_opposite_sentiment, n).alias("n_opposed"),
        )
    )
    aspect_counts = mentions.groupBy(a["aspect"]).agg(F.sum(n).cast("double"))
    expected_count = F.col("n_a") * F.col("n_b") / pattern_counts.agg(F.sum(n)).scalar()
    return (
        pair_counts.join(aspect_counts.toDF("aspect_a", "n_a"), "aspect_a")
        .join(aspect_counts.toDF("aspect_b", "n_b"), "aspect_b")
        .withColumn("lift", F.col("n_both") / expected_count)
        .select(
            "aspect_a", "aspect_b", "n_both", "lift", "n_both_negative", "n_opposed"
        )
    )
