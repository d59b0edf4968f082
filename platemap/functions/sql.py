"""Literals and small helpers for composing SQL expressions."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def double(value: float) -> str:
    """Return an exact DOUBLE literal; a bare ``0.005`` would be parsed as a DECIMAL."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def string(value: str | None) -> str:
    """Return a STRING literal, escaped to prevent SQL injection and variable substitution."""
    if value is None:
        return "string(NULL)"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a schema, table or function name."""
    return "`" + name.replace("`", "``") + "`"


def array(items: Iterable[object]) -> str:
    """Build a SQL array from expressions or integers."""
    return f"array({', '.join(map(str, items))})"


def squared(value: str) -> str:
    """Return the square of ``value``."""
    return f"(({value}) * ({value}))"


def aliased(columns: Mapping[str, str]) -> list[str]:
    """Build aliased select expressions from a mapping of column name to expression."""
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for ``agg`` and ``orderBy``, which do not parse SQL."""
    return [F.expr(expression) for expression in expressions]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Build aggregates that sum each column and preserve its name."""
    return exprs(*(f"sum({name}) AS {name}" for name in names))
