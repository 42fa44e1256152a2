"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_filled(text: ColumnOrName) -> Column:
    """Return whether the string is neither null nor empty. Whitespace counts as non-empty."""
    return null_to_empty(text) != ""


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def explode_literals(values: Iterable) -> Column:
    """Explode each row into one row per literal in ``values``."""
    return explode(array(*[lit(value) for value in values]))


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first matching ``(condition, value)`` pair, or null if none match."""
    (condition, value), *remaining_cases = cases
    case_expr = when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all conditions that evaluate to true."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def prevent_inlining(expression: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into each filter that uses it.

    Predicate pushdown inlines a projection's expressions, but never a generator's, so the value
    is wrapped in a single-element ``explode``.
    """
    return explode(array(expression))
