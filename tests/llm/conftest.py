"""Fixtures for small corpus tables and a byte-level tokenizer."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm.bpe import BpeTokenizer, tokenizer_path
from starsift.llm.queries import BYTE_VOCABULARY
from starsift.llm.tables import SCHEMAS, read_corpus_table


@pytest.fixture
def corpus(spark, tmp_path_factory) -> Callable[..., DataFrame]:
    """Return a factory that writes and reads back a named table. Rows may omit trailing columns."""

    def create_table(
        name: str, rows: Iterable[tuple], session=spark, folder=None
    ) -> DataFrame:
        folder = folder or tmp_path_factory.mktemp(name)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=100)
        return read_corpus_table(session, str(folder), name)

    return create_table


@pytest.fixture(scope="session")
def byte_tokenizer() -> BpeTokenizer:
    return BpeTokenizer(tokenizer_path(BYTE_VOCABULARY))
