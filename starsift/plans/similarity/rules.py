"""Association rule mining over liked movies, using Apriori (Agrawal and Srikant, 1994).

MLlib's FP-growth cannot limit itemsets to three items, so it would enumerate every subset of a
basket shared by five duplicate accounts.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.arrays import evaluate_once
from starsift.operators.cooccurrence import compute_co_occurrences
from starsift.operators.lookup import lookup
from starsift.operators.sizes import repartition_by_keys
from starsift.operators.totals import average_rating_pairs
from starsift.plans.similarity.movies import to_baskets, is_liked
from starsift.sources.workspace import materialize

_SECONDS_PER_BUCKET = 32


def mine_association_rules(
    ratings: DataFrame,
    min_users: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    min_confidence: float = 0.2,
) -> DataFrame:
    """Return rules with one or two liked movies as the antecedent, with confidence and lift.

    A frequent itemset must be liked by at least `min_users` users and by a `min_support` fraction
    of the users with any likes. At any data size, this bounds the number of frequent movies by the
    mean basket size divided by `min_support`.
    """
    likes = materialize(to_baskets(average_rating_pairs(ratings).filter(is_liked())))
    n_baskets = likes.select("basket").distinct().count()
    min_count = max(min_users, math.ceil(n_baskets * min_support))

    frequent_items = materialize(
        likes.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    pairs = materialize(compute_co_occurrences(likes, min_count))
    single_sets = frequent_items.select(F.array("item"), "count")
    pair_sets = pairs.filter(F.col("item") < F.col("partner")).select(
        F.array("item", "partner").alias("items"), F.col("n_common").alias("n_users")
    )
    triple_sets = _count_triples(likes, frequent_items, pairs).filter(
        F.col("n_users") >= min_count
    )

    confidence = F.col("n_users") / F.col("n_antecedent")
    lift = confidence * n_baskets / F.col("n_consequent")
    return (
        pair_sets.union(triple_sets)
        .withColumn("consequent", F.explode("items"))
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
        .join(
            single_sets.union(pair_sets).toDF("antecedent", "n_antecedent"),
            "antecedent",
        )
        .join(frequent_items.toDF("consequent", "n_consequent"), "consequent")
        .filter(confidence >= min_confidence)
        .withColumns({"confidence": confidence, "lift": lift})
        .select("antecedent", "consequent", "n_users", "confidence", "lift")
    )


def _count_triples(
    likes: DataFrame, frequent_items: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return `(items, n_users)` for the triples whose three pairs are all frequent.

    Each triple is generated once, by traversing frequent pairs in ascending order of popularity,
    which leaves very popular movies with few successors. A basket's triples are partitioned by
    first movie and by slices of the second, so no single task has to expand a large basket.
    """
    adjacency = materialize(
        pairs.join(frequent_items.toDF("item", "n_item"), "item")
        .join(frequent_items.toDF("partner", "n_partner"), "partner")
        .filter(F.array("n_item", "item") < F.array("n_partner", "partner"))
        .groupBy("item")
        .agg(F.collect_list("partner").alias("partners"))
    )

    def extend_itemsets(
        itemsets: DataFrame, item_col: str, candidates_col: str
    ) -> DataFrame:
        extended = itemsets.withColumn(item_col, F.explode(candidates_col))
        return (
            lookup(extended, adjacency.withColumnRenamed("item", item_col), item_col)
            .withColumn(
                "choices", evaluate_once(F.array_intersect("choices", "partners"))
            )
            .drop("partners")
        )

    pruned_likes = lookup(
        likes, pairs.select("item").distinct(), "item", how="left_semi"
    )
    baskets = (
        repartition_by_keys(pruned_likes, "basket")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("choices"))
    )
    baskets = baskets.filter(F.size("choices") >= 3).withColumn(
        "choices", F.sort_array("choices")
    )
    slice_starts = F.sequence(F.lit(1), F.size("choices"), F.lit(_SECONDS_PER_BUCKET))
    slices = (
        extend_itemsets(baskets, "first", "choices")
        .filter(F.size("choices") >= 2)
        .withColumn("start", F.explode(slice_starts))
    )
    second_items = F.slice("choices", F.col("start"), _SECONDS_PER_BUCKET)
    partitioned = repartition_by_keys(slices, "basket", "first", "start").withColumn(
        "seconds", second_items
    )
    return (
        extend_itemsets(partitioned, "second", "seconds")
        .withColumn("third", F.explode("choices"))
        .groupBy(F.sort_array(F.array("first", "second", "third")).alias("items"))
        .agg(F.count("*").alias("n_users"))
    )
