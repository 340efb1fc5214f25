"""Jobs that write the token folder and the review reports.

Jobs never overwrite existing output. With `show`, they print a preview of the rows written.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.plans.reports import reviews as reports
from starsift.plans.reports.reviews import TOKEN_SCHEMA, TOP_N, WORD_THRESHOLD
from starsift.session import run_concurrently
from starsift.sources.folders import (
    record_or_validate_run_args,
    exists,
    publishing,
    require_path_absent,
    require_inputs,
)
from starsift.sources.records import LABEL_COLUMNS, parse_reviews
from starsift.sources.text_files import (
    read_delimited,
    read_lines,
    read_stopwords,
    write_delimited,
)
from starsift.sources.workspace import materialize

TOKEN_FOLDER = "tokens"
ASPECT_FOLDERS = {"negative": "negative_by_aspect", "positive": "positive_by_aspect"}
WORD_FOLDERS = {"positive": "positive_words", "negative": "negative_words"}
STATISTICS_FOLDERS = ("frequent_words", "category_count", "aspect_count")
CATEGORY_WORDS_FOLDER = "top5_words"
REPORT_FOLDERS = (
    *STATISTICS_FOLDERS,
    *ASPECT_FOLDERS.values(),
    *WORD_FOLDERS.values(),
    CATEGORY_WORDS_FOLDER,
)

INPUT_PREVIEW_ROWS = 10
PREVIEW_ROWS = 20

Reports = dict[str, DataFrame]


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the review file as `(id, review, category, aspect, sentiment)`."""
    return parse_reviews(read_lines(spark, path)).select("id", "review", *LABEL_COLUMNS)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the token folder written by `store_tokens`."""
    return read_delimited(spark, path, TOKEN_SCHEMA)


def store_tokens(
    spark: SparkSession,
    review_file: str,
    stopword_file: str,
    output_dir: str,
    *,
    show: bool = False,
) -> DataFrame:
    """Write the review file's labelled tokens, then read them back and return them."""
    reviews_df = read_reviews(spark, review_file)
    write_delimited(
        reports.extract_labelled_tokens(
            reviews_df, read_stopwords(spark, stopword_file)
        ),
        output_dir,
    )
    tokens = read_tokens(spark, output_dir)
    if show:
        reviews_df.show(INPUT_PREVIEW_ROWS, truncate=60)
        tokens.show(PREVIEW_ROWS, truncate=False)
    return tokens


def write_statistics(
    spark: SparkSession,
    tokens_path: str,
    review_file: str,
    output_dir: str,
    *,
    threshold: int = WORD_THRESHOLD,
    show: bool = False,
) -> Reports:
    """Write the frequent words and the review row counts by category and by aspect."""
    require_inputs(spark, [tokens_path, review_file])
    with publishing(spark, output_dir) as staging_dir:
        counts = _materialize_token_counts(spark, tokens_path, "word")
        return _write(
            _build_statistics_reports(
                counts, read_reviews(spark, review_file), threshold
            ),
            staging_dir,
            show,
        )


def write_top_aspects(
    spark: SparkSession,
    tokens_path: str,
    output_dir: str,
    *,
    top: int = TOP_N,
    show: bool = False,
) -> Reports:
    """Write the top aspects by token count for negative reviews and for positive reviews."""
    with publishing(spark, output_dir) as staging_dir:
        counts = _materialize_token_counts(spark, tokens_path, "sentiment", "aspect")
        return _write(_build_top_aspect_reports(counts, top), staging_dir, show)


def write_top_words(
    spark: SparkSession,
    tokens_path: str,
    output_dir: str,
    *,
    top: int = TOP_N,
    show: bool = False,
) -> Reports:
    """Write the most frequent words per category for positive reviews and for negative reviews."""
    with publishing(spark, output_dir) as staging_dir:
        counts = _materialize_token_counts(
            spark, tokens_path, "sentiment", "category", "word"
        )
        return _write(_build_top_word_reports(counts, top), staging_dir, show)


def write_top_category_words(
    spark: SparkSession,
    review_file: str,
    stopword_file: str,
    output_dir: str,
    *,
    top: int = TOP_N,
    show: bool = False,
) -> DataFrame:
    """Write the most frequent words per category, computed directly from the review file."""
    require_path_absent(spark, output_dir)
    tokens = reports.extract_labelled_tokens(
        read_reviews(spark, review_file), read_stopwords(spark, stopword_file)
    )
    report_df = reports.top_words(
        materialize(reports.count_tokens(tokens, "category", "word")), top
    )
    write_delimited(report_df, output_dir)
    if show:
        _show_reports({CATEGORY_WORDS_FOLDER: report_df})
    return report_df


def write_all_review_reports(
    spark: SparkSession,
    review_file: str,
    stopword_file: str,
    output_dir: str,
    *,
    threshold: int = WORD_THRESHOLD,
    top: int = TOP_N,
    show: bool = False,
) -> list[str]:
    """Write the token folder and then the eight reports to `output_dir`, reading the tokens once.

    Rerunning after an interruption skips completed folders. Returns the names of reports written.
    """
    require_inputs(spark, [review_file, stopword_file])
    record_or_validate_run_args(
        spark,
        output_dir,
        inputs=[review_file, stopword_file],
        threshold=threshold,
        top=top,
    )
    tokens_path = f"{output_dir}/{TOKEN_FOLDER}"
    if not exists(spark, tokens_path):
        store_tokens(spark, review_file, stopword_file, tokens_path, show=show)
    pending = [
        name for name in REPORT_FOLDERS if not exists(spark, f"{output_dir}/{name}")
    ]
    if pending:
        counts = _materialize_token_counts(spark, tokens_path, "word", *LABEL_COLUMNS)
        report_dfs = {
            **_build_statistics_reports(
                counts, read_reviews(spark, review_file), threshold
            ),
            **_build_top_aspect_reports(counts, top),
            **_build_top_word_reports(counts, top),
            CATEGORY_WORDS_FOLDER: reports.top_words(counts, top),
        }
        _write({name: report_dfs[name] for name in pending}, output_dir, show)
    return pending


def read_review_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the eight report folders in `output_dir` as `(report, report_line)`."""
    report_dfs = {
        name: spark.read.text(f"{output_dir}/{name}") for name in REPORT_FOLDERS
    }
    return union_with_label(report_dfs, "report").withColumnRenamed(
        "value", "report_line"
    )


def union_with_label(
    dfs_by_label: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames with compatible schemas, prepending each one's label as `label_col`."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def _materialize_token_counts(
    spark: SparkSession, tokens_path: str, *group_cols: str
) -> DataFrame:
    return materialize(
        reports.count_tokens(read_tokens(spark, tokens_path), *group_cols)
    )


def _build_statistics_reports(
    counts: DataFrame, reviews_df: DataFrame, threshold: int
) -> Reports:
    label_counts = materialize(reports.count_labels(reviews_df))
    report_dfs = (
        reports.get_words_above_threshold(counts, threshold),
        reports.sum_and_sort_counts(label_counts, "category"),
        reports.sum_and_sort_counts(label_counts, "aspect"),
    )
    return dict(zip(STATISTICS_FOLDERS, report_dfs, strict=True))


def _build_top_aspect_reports(counts: DataFrame, top: int) -> Reports:
    return {
        folder: reports.top_aspects(reports.filter_by_sentiment(counts, sentiment), top)
        for sentiment, folder in ASPECT_FOLDERS.items()
    }


def _build_top_word_reports(counts: DataFrame, top: int) -> Reports:
    return {
        folder: reports.top_words(reports.filter_by_sentiment(counts, sentiment), top)
        for sentiment, folder in WORD_FOLDERS.items()
    }


def _write(report_dfs: Reports, output_dir: str, show: bool) -> Reports:
    spark = next(iter(report_dfs.values())).sparkSession
    write_tasks = (
        partial(write_delimited, df, f"{output_dir}/{name}")
        for name, df in report_dfs.items()
    )
    run_concurrently(spark, write_tasks)
    if show:
        _show_reports(report_dfs)
    return report_dfs


def _show_reports(report_dfs: Reports) -> None:
    for name, df in report_dfs.items():
        print(name)
        df.show(PREVIEW_ROWS, truncate=False)
