"""A persisted inverted index of the reviews, searched with BM25 (Robertson and Zaragoza, 2009)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators.ranking import top_per_group
from starsift.operators.words import documents
from starsift.sources.folders import publishing, require_inputs
from starsift.sources.workspace import materialize

# BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75

_POSTINGS_SCHEMA = "word string, id bigint, tf bigint, length int, shard int"
_CORPUS_SCHEMA = "n_documents bigint, mean_length double, n_shards int"


def build_index(
    reviews: DataFrame, stopwords: DataFrame, output_dir: str, n_shards: int = 16
) -> None:
    """Build an inverted index of the reviews and write it to the new folder `output_dir`.

    Postings are partitioned by word hash and sorted by word, so a search reads only its terms'
    partitions and skips most row groups within them. A common word's postings span many files.
    """
    docs = documents(reviews, stopwords).withColumn("length", F.size("words"))
    postings = materialize(
        docs.select("id", "length", F.posexplode("words").alias("position", "word"))
        .groupBy("id", "length", "word")
        .agg(F.count("*").alias("tf"), (F.min("position") == 0).alias("opens_document"))
    )
    corpus_stats = postings.filter("opens_document").agg(
        F.count("*").alias("n_documents"),
        F.avg("length").alias("mean_length"),
        F.lit(n_shards).alias("n_shards"),
    )
    sorted_postings = postings.select(
        "word", "id", "tf", "length", _shard(F.col("word"), n_shards).alias("shard")
    ).orderBy("shard", "word", "id")
    with publishing(reviews.sparkSession, output_dir) as staging_dir:
        sorted_postings.write.partitionBy("shard").parquet(f"{staging_dir}/postings")
        corpus_stats.write.parquet(f"{staging_dir}/corpus")


def search_index(
    spark: SparkSession, index_dir: str, queries: Sequence[str], k: int = 20
) -> DataFrame:
    """Return the top `k` reviews by BM25 score for each query of whitespace-separated terms."""
    require_inputs(spark, [index_dir])
    corpus_stats = (
        spark.read.schema(_CORPUS_SCHEMA).parquet(f"{index_dir}/corpus").first()
    )
    terms_by_query = {query: query.lower().split() for query in queries}
    all_terms = sorted({term for terms in terms_by_query.values() for term in terms})
    word = F.col("word")
    tf = F.col("tf")
    doc_freq = F.col("df")
    postings = (
        spark.read.schema(_POSTINGS_SCHEMA)
        .parquet(f"{index_dir}/postings")
        .filter(
            F.col("shard").isin(
                [_shard(F.lit(term), corpus_stats.n_shards) for term in all_terms]
            )
        )
        .filter(word.isin(all_terms))
    )
    idf = F.log(1 + (corpus_stats.n_documents - doc_freq + 0.5) / (doc_freq + 0.5))
    tf_weight = (
        (K1 + 1)
        * tf
        / (tf + K1 * (1 - B + B * F.col("length") / corpus_stats.mean_length))
    )
    matching_queries = F.array(
        *(F.when(word.isin(terms), query) for query, terms in terms_by_query.items())
    )
    doc_freq_by_term = postings.groupBy(word).agg(F.count("*").alias("df"))
    scores = (
        postings.join(F.broadcast(doc_freq_by_term), "word")
        .withColumn("search_text", F.explode(F.array_compact(matching_queries)))
        .groupBy("search_text", "id")
        .agg(F.sum(idf * tf_weight).alias("score"))
    )
    top_results = top_per_group(
        scores, ["search_text"], [F.round("score", 9).desc(), "id"], k
    )
    return top_results.select("search_text", "rank_no", "id", "score")


def _shard(word: Column, n_shards: int) -> Column:
    return F.pmod(F.hash(word), F.lit(n_shards))
