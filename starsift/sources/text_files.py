"""Line-based readers and writers for headerless UTF-8 text files."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.arrays import evaluate_once
from starsift.functions.fields import TAB, format_delimited_line, null_if_empty
from starsift.sources.folders import publishing, require_inputs
from starsift.sources.versioned import partition_value

Paths = str | Sequence[str]


def to_path_list(paths: Paths) -> list[str]:
    """Normalize a single path or a sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def source_file_name() -> Column:
    """Return the percent-decoded name of each row's source file."""
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, directories or globs as `(file_name, line_no, raw_line)`.

    `line_no` is a sort key rather than a line number: it orders lines by file path and then by
    position in the file, regardless of input splits. A large file may be supplied as part files in
    a `file_name=<name>` partition directory, in which case `<name>` is used as its file name.
    """
    require_inputs(spark, to_path_list(paths))
    text_df = spark.read.text(to_path_list(paths))
    file_name = source_file_name()
    if "file_name" in text_df.columns:
        text_df = spark.read.schema("value string, file_name string").text(
            to_path_list(paths)
        )
        file_name = F.coalesce("file_name", F.lit(""))
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    return text_df.select(
        file_name.alias("file_name"),
        sort_key.alias("line_no"),
        F.col("value").alias("raw_line"),
    )


def get_input_file_names(lines: DataFrame) -> set[str]:
    """Return the `file_name` of every input file of a `read_lines` result, including empty ones."""
    names = set()
    for uri in lines.inputFiles():
        *folders, name = map(unquote, uri.split("/"))
        partition_values = (
            partition_value(folder)
            for folder in folders
            if folder.startswith("file_name=")
        )
        names.add(next(partition_values, name))
    return names


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read a stopword list as `(word)`, one entry per non-empty line, without normalization."""
    require_inputs(spark, [path])
    return spark.read.text(path).toDF("word").filter(F.col("word") != "")


def read_delimited(
    spark: SparkSession, path: str, schema: str, separator: str = TAB
) -> DataFrame:
    """Read files written by `write_delimited`. Empty, missing and uncastable fields become null."""
    require_inputs(spark, [path])
    lines = spark.read.text(path).select(
        evaluate_once(F.split("value", separator)).alias("fields")
    )
    return lines.select(
        *(
            null_if_empty(F.get("fields", index))
            .try_cast(field.dataType)
            .alias(field.name)
            for index, field in enumerate(StructType.fromDDL(schema))
        )
    )


def write_delimited(rows: DataFrame, path: str, separator: str = TAB) -> None:
    """Atomically write `rows` to a new directory as unquoted lines, with nulls as empty fields.

    Sort order is preserved when the part files are read in file name order.
    """
    line = format_delimited_line((rows[name] for name in rows.columns), separator)
    with publishing(rows.sparkSession, path) as staging_path:
        rows.select(line).write.text(staging_path)
