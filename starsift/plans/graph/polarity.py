"""A sentiment lexicon built from two seed words by label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.lookup import RepeatedLookup
from starsift.operators.words import count_word_co_occurrences, with_words
from starsift.sources.workspace import RollingTable, materialize


def propagate_polarity(
    reviews: DataFrame,
    stopwords: DataFrame,
    pos_seed: str,
    neg_seed: str,
    iterations: int = 10,
) -> DataFrame:
    """Compute each word's polarity, from 0 for `neg_seed` to 1 for `pos_seed`.

    Non-seed words start at 0.5. Each iteration sets them to the mean polarity of their neighbours,
    weighted by co-occurrence count.
    """
    edges = materialize(
        count_word_co_occurrences(with_words(reviews.select("review"), stopwords))
    )
    word, weight = F.col("word"), F.col("n")
    seed_score = F.when(word == pos_seed, 1.0).when(word == neg_seed, 0.0)
    n_neighbours = F.count("*").alias("n_neighbours")
    mean = F.sum(weight * F.col("polarity")) / F.sum(weight)

    words = edges.groupBy(word).agg(
        n_neighbours, seed_score.otherwise(0.5).alias("polarity")
    )
    checkpoint = RollingTable()
    with RepeatedLookup(edges, "neighbour") as by_neighbour:
        for _ in range(iterations):
            joined = by_neighbour.join(
                words.select(word.alias("neighbour"), "polarity")
            )
            words = checkpoint.advance(
                joined.groupBy(word).agg(
                    n_neighbours, seed_score.otherwise(mean).alias("polarity")
                )
            )
    return words
