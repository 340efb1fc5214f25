"""Export of stored reviews to the delimited format that the review jobs read."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.fields import SEMICOLON
from starsift.sources.records import LABEL_COLUMNS
from starsift.sources.text_files import read_delimited, write_delimited

log = logging.getLogger(__name__)

_SCHEMA = "id bigint, review string, category string, aspect string, sentiment string"
_TEXT_COLUMNS = ("review", *LABEL_COLUMNS)

# The format has no quoting, so these characters would be read as field or line delimiters.
_DELIMITER_PATTERN = r"[;\r\n]"


class ExportResult(NamedTuple):
    """The rows read back from the export, and the number of rows that had a delimiter replaced."""

    rows: DataFrame
    n_altered: int


def export_reviews(reviews: DataFrame, output_path: str) -> ExportResult:
    """Write one line per row to a new directory, replacing embedded delimiters with spaces."""
    cleaned = (
        F.regexp_replace(name, _DELIMITER_PATTERN, " ").alias(name)
        for name in _TEXT_COLUMNS
    )
    write_delimited(reviews.select("id", *cleaned), output_path, SEMICOLON)
    n_altered = reviews.filter(
        F.concat_ws("", *_TEXT_COLUMNS).rlike(_DELIMITER_PATTERN)
    ).count()
    log.info("replaced a semicolon or line break in %d exported rows", n_altered)
    return ExportResult(
        read_delimited(reviews.sparkSession, output_path, _SCHEMA, SEMICOLON), n_altered
    )
