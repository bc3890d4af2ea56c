"""Helpers for SQL quoting and column selection."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Quote a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote a SQL string literal, escaping '${name}' to prevent Spark's variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(quote_name(name))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Catalyst inlines a projected expression into every filter that it pushes below the projection,
    but it does not push such filters below a generator.
    """
    return F.explode(F.array(expr))
