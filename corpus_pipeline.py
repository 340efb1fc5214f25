"""Preprocess raw documents into token ids for model training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus table directory. All stages
but the last preserve the `documents` schema, and all return empty output for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import bpe, decontamination, lines, simhash, toxicity
from starsift.llm.queries import PASSAGE_TOKENS, WORD_VOCABULARY
from starsift.llm.tables import held_out, read_corpus_table
from starsift.operators.sizes import repartition_if_small
from starsift.session import build_session
from starsift.sources.folders import require_path_absent
from starsift.sources.tables import write_table
from starsift.sources.workspace import RollingTable, materialize


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels, excluding the held-out split.

    Null and empty texts score like any text with no informative words. If there are no labels,
    all documents are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out())
    return toxicity.drop_toxic_documents(
        docs, toxicity.fit_toxicity_model(docs, labels)
    )


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop recurring lines from all but their first document, leaving one copy intact.

    Lines over 50 words are dropped from the second document that contains them onward. Documents
    made up mostly of repeated lines keep them until the next stage, which needs intact copies to
    match near-duplicates.

    All rows are kept. `n_chars` is recomputed, and is null for null text.
    """
    rule = lines.TemplateRule(passage_tokens=PASSAGE_TOKENS, spare_copies=True)
    return _update_char_count(lines.drop_recurring_lines(docs, rule, keep_first=True))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster. Lines over 50 words that the remaining documents still
    share are then kept only in the first of those documents.
    """
    deduplicated = materialize(simhash.deduplicate_documents(docs))
    return _update_char_count(
        lines.drop_repeated_passages(deduplicated, PASSAGE_TOKENS)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated_documents(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids with checksums of the ids and decoded text. Null text yields no tokens."""
    tokenizer = bpe.BpeTokenizer(bpe.tokenizer_path(WORD_VOCABULARY))
    encoded = bpe.encode_and_decode(repartition_if_small(docs), tokenizer)
    return encoded.select("doc_id", *bpe.checksum_columns(), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_template_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, passing intermediate results through the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = RollingTable()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="the new Parquet folder for the token ids")
    options = parser.parse_args()
    spark = build_session()
    require_path_absent(spark, options.output)
    write_table(run(spark, options.tables), options.output)


if __name__ == "__main__":
    main()
