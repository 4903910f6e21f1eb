"""Named queries that run each of the library's jobs on a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables use a new
scratch directory; call the underlying job to write to a permanent location. The `sql` directory
holds equivalent DuckDB queries, which the tests use as a reference.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all public functions defined in this package's modules, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql(name: str) -> str | None:
    """Load the DuckDB reference SQL for a named query, or None if it has no fixed result.

    Each `{{other}}` placeholder expands to the statement in `other.sql`, as a subquery.
    """
    sql_file = resources.files(__name__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_reference_sql(match[1])})",
        sql_file.read_text(),
    )
