"""Null-aware predicates and ordered conditional labelling."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    transform,
    try_divide,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return a Column, given a column or its name."""
    return col(value) if isinstance(value, str) else value


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced. Works inside other lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(column(condition), lit(False))


def is_not_true(condition: ColumnOrName) -> Column:
    """Check whether a condition is false or null."""
    return ~is_true(condition)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def is_null_or_not_in(value: ColumnOrName, *excluded: str) -> Column:
    """Apply ``NOT IN`` with document-store semantics: unlike in SQL, a null value matches."""
    value = column(value)
    return value.isNull() | ~value.isin(*excluded)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first true condition, else ``otherwise`` (a string is treated as a literal)."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in the given order."""
    labels = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(*labels), "")


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, unrounded; null if ``denominator`` is 0."""
    return try_divide(100.0 * column(numerator), column(denominator))
