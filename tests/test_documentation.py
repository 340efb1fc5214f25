"""Tests that the query catalog stays in sync with the query docstrings."""

import inspect
from pathlib import Path

from starsift.registry import discover_queries

QUERY_CATALOG_PATH = Path(__file__).resolve().parents[1] / "QUERIES.md"


def test_query_catalog_matches_docstrings():
    catalog = " ".join(QUERY_CATALOG_PATH.read_text(encoding="utf-8").split())
    queries = discover_queries()
    assert catalog.count("- **`") == len(queries)
    for name, query in queries.items():
        assert f"**`{name}`**: {' '.join(inspect.getdoc(query).split())}" in catalog
