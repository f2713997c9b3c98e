"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. Intended for library constants; use ``lit`` for user input."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for DataFrame methods that do not accept SQL strings, such as ``agg``."""
    return [F.expr(expression) for expression in expressions]


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name``."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def map_names_to_elements(array: str, names: Iterable[str]) -> dict[str, str]:
    """Map each name to the element of ``array`` at the same index. Out-of-bounds elements are null."""
    return {name: f"get({array}, {index})" for index, name in enumerate(names)}


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression returning the label of the first true condition, defaulting to ``otherwise`` or null."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise) if otherwise else 'NULL'} END"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Unlike :func:`with_columns_once`, this works inside lambdas.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def with_columns_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated exactly once per row.

    Catalyst inlines a regular alias into every filter pushed down past it, and into a lambda that is its only
    consumer, where it is then evaluated once per array element. A generator acts as a barrier to this inlining.
    """
    return rows.selectExpr(
        "*", f"inline(array(struct({', '.join(alias_exprs(expressions))})))"
    )
