"""Corpus table schemas and reader, plus derived columns shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.sources.folders import require_inputs

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

_N_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a file or a directory."""
    path = f"{data_dir}/{table_name}.parquet"
    require_inputs(spark, [path])
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% held out from all training. Null ids are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _N_FOLDS == 0, F.lit(True)
    )


def document_key() -> Column:
    """Build a join key that identifies a document even when `doc_id` is null or duplicated.

    Rows with the same id and text share a key. Keys sort by id, nulls last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("has_no_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
