"""N-gram analyses: compound words, multi-word stopwords and negation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import sliding_window_structs, append_null
from starsift.operators.lookup import lookup
from starsift.operators.words import (
    count_words,
    tokenize_reviews,
    with_words,
    without_stopwords,
)
from starsift.sources.workspace import materialize


def find_compounds(
    reviews: DataFrame, stopwords: DataFrame, min_count: int = 5, min_dice: float = 0.25
) -> DataFrame:
    """Find bigrams whose frequency and Dice coefficient suggest they are compound words."""
    bigrams = sliding_window_structs(F.col("words"), "first_word", "second_word")
    # A row's last token is paired with null, so unigram counts can be derived from bigram counts.
    bigram_counts = materialize(
        tokenize_reviews(reviews)
        .select(F.inline(bigrams))
        .groupBy("first_word", "second_word")
        .agg(F.count("*").alias("n_pair"))
    )
    unigram_counts = bigram_counts.groupBy(F.col("first_word").alias("word")).agg(
        F.sum("n_pair")
    )
    non_stopword_counts = without_stopwords(unigram_counts, stopwords)
    candidates = bigram_counts.filter(F.col("n_pair") >= min_count).dropna()
    for word_col, count_col in (("first_word", "n_first"), ("second_word", "n_second")):
        candidates = lookup(
            candidates,
            non_stopword_counts.toDF(word_col, count_col),
            word_col,
            skew_like=bigram_counts,
        )
    dice = 2 * F.col("n_pair") / (F.col("n_first") + F.col("n_second"))
    return candidates.filter(dice >= min_dice).select(
        "first_word", "second_word", "n_pair", "n_first", "n_second", dice.alias("dice")
    )


def count_words_phrase_aware(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count each word before (`n_plain`) and after (`n_kept`) removing multi-word stopwords."""
    phrases = stopwords.select(F.col("word").alias("phrase")).filter(
        F.col("phrase").contains(" ")
    )
    phrase_lengths = [
        n
        for (n,) in phrases.select(F.size(F.split("phrase", " "))).distinct().collect()
    ]
    if not phrase_lengths:
        return (
            count_words(reviews, stopwords)
            .select("word", "n", "n")
            .toDF("word", "n_plain", "n_kept")
        )
    n_plain = F.sum(F.when(F.col("place").isNull(), F.col("count")))
    return (
        without_stopwords(
            _explode_tokens_and_matches(reviews, phrases, phrase_lengths), stopwords
        )
        .groupBy("word", "place")
        .count()
        .groupBy("word")
        .agg(n_plain.alias("n_plain"), (n_plain - F.count("place")).alias("n_kept"))
    )


def _explode_tokens_and_matches(
    reviews: DataFrame, phrases: DataFrame, phrase_lengths: list[int]
) -> DataFrame:
    """Explode reviews into `(word, place)` rows.

    Each token yields one row with a null `place`, plus one row with its position for every phrase
    match that covers it.
    """
    token_fields = [f"token_{index}" for index in range(max(phrase_lengths))]
    spans = tokenize_reviews(reviews, "line_no").select(
        "line_no",
        F.posexplode(sliding_window_structs(F.col("words"), *token_fields)).alias(
            "start", "span"
        ),
    )
    tokens = [F.col("span")[name] for name in token_fields]
    ngrams = (
        F.when(tokens[n - 1].isNotNull(), F.concat_ws(" ", *tokens[:n]))
        for n in [1, *phrase_lengths]
    )
    candidates = spans.select(
        "line_no", "start", F.explode(F.array(*ngrams)).alias("phrase")
    )
    phrase_lookup = phrases.distinct().withColumn("is_match", F.lit(True))
    token_position = F.struct(
        "line_no", (F.col("start") + F.col("offset")).alias("position")
    )
    return (
        lookup(candidates.dropna(), phrase_lookup, "phrase", how="left")
        .filter(F.col("is_match") | ~F.col("phrase").contains(" "))
        .select("*", F.posexplode(F.split("phrase", " ")).alias("offset", "word"))
        .select("word", F.when(F.col("is_match"), token_position).alias("place"))
    )


def find_negated_words(
    reviews: DataFrame, stopwords: DataFrame, negation: str
) -> DataFrame:
    """Find the words that follow `negation` and their share of negated occurrences, by sentiment.

    Stopwords and punctuation between the negation and the word are ignored.
    """
    other_stopwords = stopwords.filter(F.col("word") != negation)
    bigrams = sliding_window_structs(append_null(F.col("words")), "previous", "word")
    return (
        with_words(reviews.select("sentiment", "review"), other_stopwords)
        .select("sentiment", F.inline(bigrams))
        .filter(F.col("word") != negation)
        .groupBy("sentiment", "word")
        .agg(
            F.count_if(F.col("previous") == negation).alias("n_negated"),
            F.count("*").alias("n_total"),
        )
        .filter(F.col("n_negated") > 0)
        .withColumn("negated_share", F.col("n_negated") / F.col("n_total"))
    )
