"""Synonym detection by distributional similarity.

A word's vector holds its positive pointwise mutual information (PPMI) with each context word, which
is what word2vec implicitly factorizes (Levy and Goldberg, 2014). The vectors are sparse, so exact
nearest neighbours are found through shared contexts, and no embeddings have to fit on one machine.

The syllables of a compound share contexts without being synonyms, so they are merged into one word
first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import sliding_window_structs
from starsift.operators.cooccurrence import top_k_by_cosine
from starsift.operators.lookup import get_latest_non_null, lookup
from starsift.operators.ranking import top_per_group
from starsift.operators.spellings import resolve_spellings
from starsift.operators.words import count_word_co_occurrences, tokenize_reviews
from starsift.sources.workspace import materialize

# Pseudocount added to the observed and expected counts to shrink the PMI of rare pairs.
_CO_OCCURRENCE_PRIOR = 2
# Minimum bigram count and Dice coefficient for two syllables to form a compound.
_MIN_COMPOUND_COUNT, _MIN_COMPOUND_DICE = 3, 0.25
# Longer sequences are treated as phrases and split where the Dice coefficient is below _FIRM_DICE.
_MAX_SYLLABLES, _FIRM_DICE = 3, 0.75
_FIRM, _LOOSE, _APART = " ", "_", "/"


def find_similar_words(
    reviews: DataFrame,
    stopwords: DataFrame,
    k: int = 5,
    min_count: int = 10,
    window: int = 4,
) -> DataFrame:
    """Return `(word, rank_no, related_word, n_shared_contexts, similarity)` for frequent words.

    Each word gets one row per frequent word it shares a context with, up to `k`. Pairs with no
    shared positive-PMI context rank last, with similarity 0. Texts are deduplicated so that copies
    of a review do not inflate the counts.
    """
    texts = materialize(_tokenize_with_compounds(reviews, stopwords))
    frequent_words = (
        texts.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .filter(F.col("count") >= min_count)
    )
    co_occurrences = materialize(count_word_co_occurrences(texts, window))
    marginals = materialize(
        co_occurrences.groupBy("word").agg(F.sum("n").cast("double").alias("n_word"))
    )
    word_contexts = lookup(
        co_occurrences, marginals.join(frequent_words, "word", "left_semi"), "word"
    )
    word_contexts = lookup(
        word_contexts,
        marginals.toDF("neighbour", "n_neighbour"),
        "neighbour",
        skew_like=co_occurrences,
    )
    expected = (
        F.col("n_word") * F.col("n_neighbour") / marginals.agg(F.sum("n_word")).scalar()
    )
    pmi = F.log((F.col("n") + _CO_OCCURRENCE_PRIOR) / (expected + _CO_OCCURRENCE_PRIOR))
    word_contexts = materialize(
        word_contexts.select("neighbour", "word", pmi).toDF("basket", "item", "weight")
    )

    nearest = materialize(
        top_k_by_cosine(word_contexts.filter(F.col("weight") > 0), k, min_common=1)
    )
    candidates = nearest.unionByName(
        _find_fallback_candidates(word_contexts, nearest, k), allowMissingColumns=True
    )
    order = [F.asc_nulls_last("place"), F.desc("n_common"), "partner"]
    ranked = top_per_group(
        candidates.withColumnRenamed("rank_no", "place"), ["item"], order, k
    )
    return ranked.select(
        "item", "rank_no", "partner", "n_common", F.zeroifnull("cosine")
    ).toDF("word", "rank_no", "related_word", "n_shared_contexts", "similarity")


def _tokenize_with_compounds(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Tokenize each distinct text into `words`, joining a compound's syllables with spaces."""
    by_text = tokenize_reviews(
        get_latest_non_null(reviews, "id", "review"), "id"
    ).groupBy("words")
    texts = materialize(by_text.agg(F.min("id").alias("id")))
    spellings = resolve_spellings(texts, stopwords)
    bigrams = F.posexplode(sliding_window_structs(F.col("words"), "token", "follower"))
    tokens = texts.select("id", bigrams.alias("position", "pair")).select(
        "id", "position", "pair.*"
    )
    with_next = lookup(
        tokens, spellings.toDF("follower", "next"), "follower", how="left"
    )
    normalized = lookup(with_next, spellings, "token", skew_like=tokens)
    syllables = materialize(normalized.select("id", "position", "word", "next"))

    with_separators = lookup(
        syllables, _find_compounds(syllables), "word", "next", how="left"
    )
    fragment = F.struct(
        "position", F.concat("word", F.coalesce("joint", F.lit(_APART))).alias("text")
    )
    delimited_text = F.array_join(F.sort_array(F.collect_list(fragment))["text"], "")

    def split_phrase(phrase: Column) -> Column:
        is_single_word = (
            F.regexp_count(phrase, F.lit(f"[{_FIRM}{_LOOSE}]")) < _MAX_SYLLABLES
        )
        return F.split(
            F.when(is_single_word, F.translate(phrase, _LOOSE, _FIRM)).otherwise(
                phrase
            ),
            _LOOSE,
        )

    phrases = F.regexp_extract_all(delimited_text, F.lit(f"[^{_APART}]+"), 0)
    return with_separators.groupBy("id").agg(
        F.flatten(F.transform(phrases, split_phrase)).alias("words")
    )


def _find_compounds(syllables: DataFrame) -> DataFrame:
    """Return `(word, next, joint)` for bigrams that form a compound; `joint` is the separator."""
    bigram_counts = materialize(
        syllables.groupBy("word", "next").agg(F.count("*").alias("n"))
    )
    unigram_counts = materialize(
        bigram_counts.groupBy("word").agg(F.sum("n").alias("n_word"))
    )
    candidates = bigram_counts.filter(
        (F.col("n") >= _MIN_COMPOUND_COUNT) & (F.col("word") != F.col("next"))
    )
    candidates = lookup(
        lookup(candidates, unigram_counts, "word"),
        unigram_counts.toDF("next", "n_next"),
        "next",
        skew_like=bigram_counts,
    )
    dice = 2 * F.col("n") / (F.col("n_word") + F.col("n_next"))
    separator = F.when(dice >= _FIRM_DICE, _FIRM).otherwise(_LOOSE).alias("joint")
    return materialize(
        candidates.filter(dice >= _MIN_COMPOUND_DICE).select("word", "next", separator)
    )


def _find_fallback_candidates(
    word_contexts: DataFrame, nearest: DataFrame, k: int
) -> DataFrame:
    """For words with fewer than `k` matches, return the other top-PMI words in their contexts."""
    complete_words = nearest.filter(F.col("rank_no") == k).select("item")
    fallback_contexts = lookup(word_contexts, complete_words, "item", how="left_anti")
    top_per_context = top_per_group(
        word_contexts, ["basket"], [F.desc("weight"), "item"], k + 1
    )
    candidates = materialize(
        top_per_context.select("basket", F.col("item").alias("partner"))
    )
    return (
        lookup(fallback_contexts, candidates, "basket")
        .filter(F.col("item") != F.col("partner"))
        .groupBy("item", "partner")
        .agg(F.count("*").alias("n_common"))
        .join(nearest, ["item", "partner"], "left_anti")
    )
