"""Queries that run the review analyses on the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.reviews import labels, phrases, search, sentences, vocabulary
from starsift.sources.tables import read_table, read_tables, write_table
from starsift.sources.workspace import scratch_path

# In the language of the stored reviews, these mean "not", and "bed", "bed dust" and "not good bad".
NEGATION = "zom"
SEARCHES = ("mlek", "mlek tlin", "zom vlat krun")


def aspect_sentiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment scores by category and aspect, counting each review once per group.

    `net_score` ranges from -1 to 1, and `grain` identifies each row's aggregation level.
    """
    return labels.build_scorecard(read_table(spark, data_dir, "reviews"))


def aspect_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of aspects that co-occur in the same review.

    Includes how often both aspects are negative and how often they have opposite sentiments.
    """
    return labels.compute_co_mentions(read_table(spark, data_dir, "reviews"))


def polar_words_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words most indicative of positive or negative sentiment in each category.

    Words are ranked by log odds, so those that are common in both sentiments do not appear.
    """
    return vocabulary.find_polar_words(*_read_reviews_and_stopwords(spark, data_dir))


def relevant_words_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words per category by TF-IDF.

    TF-IDF down-weights words that appear in most reviews.
    """
    return vocabulary.rank_words_by_tfidf(*_read_reviews_and_stopwords(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words whose counts are split across spellings by missing accents or Unicode form.

    `main_word` is the most frequent spelling in each group, and `n_group` is the group's total.
    """
    return vocabulary.find_spelling_variants(
        *_read_reviews_and_stopwords(spark, data_dir)
    )


def review_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review length statistics by aspect and sentiment.

    The aspect ranking uses token counts rather than review counts, so it is biased towards groups
    with long reviews.
    """
    return vocabulary.profile_review_lengths(
        *_read_reviews_and_stopwords(spark, data_dir)
    )


def compound_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigrams that are likely two-syllable words split by tokenization.

    A bigram is included if its Dice coefficient shows that the two tokens rarely occur apart.
    """
    return phrases.find_compounds(*_read_reviews_and_stopwords(spark, data_dir))


def phrase_aware_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word counts before and after removing multi-word stopwords.

    The reports only match single-token stopwords. `n_plain` is the count they use, and `n_kept` is
    the count after stopword phrases are also removed.
    """
    return phrases.count_words_phrase_aware(
        *_read_reviews_and_stopwords(spark, data_dir)
    )


def negated_words(
    spark: SparkSession, data_dir: str, negation: str = NEGATION
) -> DataFrame:
    """Return words that follow a negation ("not"), which makes their raw counts misleading.

    `negated_share` is computed per sentiment.
    """
    return phrases.find_negated_words(
        *_read_reviews_and_stopwords(spark, data_dir), negation
    )


def review_search(
    spark: SparkSession, data_dir: str, queries: Sequence[str] = SEARCHES
) -> DataFrame:
    """Return the top 20 reviews for each keyword query.

    Builds an inverted index first, then ranks by BM25 using only that index.
    """
    index_dir = scratch_path(spark, "review-index")
    search.build_index(*_read_reviews_and_stopwords(spark, data_dir), index_dir)
    return search.search_index(spark, index_dir, queries)


def review_sentence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sentence the best-matching label among its review's labels.

    The word reports, by contrast, attribute a review's full text to every one of its labels.
    """
    labelled_sentences = sentences.label_sentences(
        *read_tables(spark, data_dir, "reviews", "stopwords")
    )
    return write_table(labelled_sentences, scratch_path(spark, "sentences"))


def _read_reviews_and_stopwords(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "reviews", "stopwords")
