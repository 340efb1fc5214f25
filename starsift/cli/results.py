"""Output helpers for command results."""

from pyspark.sql import DataFrame

from starsift.sources.tables import write_table


def write_or_show(df: DataFrame, output: str | None) -> None:
    """Write `df` as Parquet to the new directory `output` if given, else show its first rows."""
    if output:
        write_table(df, output)
    else:
        df.show(truncate=60)
