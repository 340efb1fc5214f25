"""Queries that run the operators with production parameters. Each takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import (
    bpe,
    decontamination,
    extraction,
    language,
    lines,
    neighbours,
    packing,
    simhash,
    toxicity,
    urls,
)
from starsift.llm.tables import held_out, read_corpus_table
from starsift.operators.sizes import repartition_if_small
from starsift.sources.workspace import scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
QUERY_ID_STEP = 100
PASSAGE_TOKENS = 50

URL_RULES = [
    ("com/", urls.ALLOW),
    ("example.com/en/", urls.BLOCK),
    ("www.example.com/en/", urls.ALLOW),
    ("net/es/", urls.BLOCK),
    ("net/fr/", urls.BLOCK),
]


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def build_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 byte-level tokens, then write and reload them."""
    tokenizer = bpe.BpeTokenizer(bpe.tokenizer_path(BYTE_VOCABULARY))
    sequences = packing.pack_documents(_read_documents(spark, data_dir), tokenizer)
    return packing.write_sequences(sequences, scratch_path(spark, "sequences"))


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    tokenizer = bpe.BpeTokenizer(bpe.tokenizer_path(WORD_VOCABULARY))
    encoded = bpe.encode_and_decode(_read_documents(spark, data_dir), tokenizer)
    return encoded.select("doc_id", *bpe.checksum_columns())


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and any spans in other languages.

    The 20% holdout set is excluded from training.
    """
    documents = _read_documents(spark, data_dir).withColumn("held_out", held_out())
    model = language.fit_language_model(documents.filter(~F.col("held_out")))
    predictions = language.identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def remove_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in five or more documents.

    A line of over 50 words is removed if it occurs in even one earlier document.
    """
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    rule = lines.TemplateRule(passage_tokens=PASSAGE_TOKENS)
    return lines.drop_recurring_lines(documents, rule, count_as="n_dropped_lines")


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other vectors for each vector whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.find_nearest_neighbours(queries, vectors)


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its character count."""
    pages = repartition_if_small(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extraction.extract_text(pages).select("page_id", "url", "text", n_chars)


def find_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the supporting examples.

    Holdout labels are excluded from training.
    """
    documents = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, labels)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "evidence"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return urls.apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a benchmark item, with the item and word-level edit distance."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(_read_documents(spark, data_dir), benchmark)
