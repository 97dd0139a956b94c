"""Scalar and aggregate expressions composed from Spark's built-in functions.

Expressions are Spark SQL strings built from column names or other expressions. They work wherever
Spark accepts SQL, such as `selectExpr`, `where` and `F.expr`. A string needs one JVM call, while a
`Column` needs about a dozen per operator, which adds up to seconds over hundreds of features.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

Sql = str


def named(expressions: Mapping[str, Sql] | None = None, **kwargs: Sql) -> list[Column]:
    """Convert named SQL expressions to aliased columns for `select`, `groupBy` or `agg`."""
    return [
        expr(f"{sql} AS `{name}`")
        for name, sql in {**(expressions or {}), **kwargs}.items()
    ]


def literal(value: int | float | str | date) -> Sql:
    """Format a Python value as a SQL literal. Floats become doubles rather than decimals."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        # Spark substitutes `${name}` anywhere in SQL text, even inside string literals.
        return "'" + escaped.replace("${", "$\\{") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def array(elements: Iterable[Sql]) -> Sql:
    return f"array({', '.join(elements)})"


def struct(fields: Mapping[str, Sql] | None = None, **kwargs: Sql) -> Sql:
    pairs = [
        f"{literal(name)}, {sql}" for name, sql in {**(fields or {}), **kwargs}.items()
    ]
    return f"named_struct({', '.join(pairs)})"


def is_in(value: Sql, choices: Iterable[int | str | date]) -> Sql:
    """Build an `IN` predicate for `value`, or `false` if `choices` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"(({value}) IN ({in_list}))" if in_list else "false"
