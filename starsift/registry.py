"""Registry of named queries and their SQL definitions."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Every public function in these modules is registered as a query.
_QUERY_MODULES = (
    "starsift.plans.reports.queries",
    "starsift.plans.ingest.queries",
    "starsift.plans.quality.queries",
    "starsift.plans.incremental.queries",
    "starsift.plans.ratings.queries",
    "starsift.plans.reviews.queries",
    "starsift.plans.similarity.queries",
    "starsift.plans.graph.queries",
    "starsift.plans.estimates.queries",
    "starsift.plans.models.queries",
    "starsift.streaming.queries",
    "starsift.plans.steps.files",
    "starsift.plans.steps.ratings",
    "starsift.plans.steps.reviews",
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the functions defined in `module`, excluding imports and underscore-prefixed names."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_queries() -> dict[str, Query]:
    """Return all `(spark, data_dir)` query functions, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in get_public_functions(import_module(module)).items()
    }


def load_sql_definition(query: Query) -> str | None:
    """Return DuckDB SQL for `query` over the stored tables, or None if it has no SQL equivalent.

    The SQL is read from `sql/<name>.sql` in the query's package. It may use the views in
    `sources/sql/views.sql`, and `@name` to inline a file from the same directory as a subquery.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_dir = resources.files(package) / "sql"
    if not (sql_dir / f"{query.__name__}.sql").is_file():
        return None
    views = _read_sql(resources.files("starsift.sources") / "sql", "views")
    return f"{views}SELECT * FROM (\n{_read_sql(sql_dir, query.__name__)})"


def _read_sql(sql_dir: Traversable, name: str) -> str:
    text = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{_read_sql(sql_dir, match[1])})", text)
