"""String predicates and normalization. "Empty" means null or ``''``; whitespace is not empty."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, trim, when

from plumbline.functions.logic import ColumnOrName, column


def non_empty(text: ColumnOrName) -> Column:
    """Check whether a string is neither null nor ``''``."""
    text = column(text)
    return text.isNotNull() & (text != "")


def is_empty(text: ColumnOrName) -> Column:
    """Check whether a string is null or ``''``."""
    return ~non_empty(text)


def blank_to_null(text: ColumnOrName) -> Column:
    """Convert ``''`` to null."""
    text = column(text)
    return when(text != "", text)


def null_to_blank(text: ColumnOrName) -> Column:
    """Convert null to ``''``."""
    return coalesce(column(text), lit(""))


def first_non_empty(*cols: ColumnOrName) -> Column:
    """Return the first non-empty string, or null."""
    return coalesce(*map(blank_to_null, cols))


def collapse_spaces(text: ColumnOrName) -> Column:
    """Trim spaces and collapse consecutive spaces to one; tabs and other whitespace are preserved."""
    return trim(regexp_replace(text, " {2,}", " "))
