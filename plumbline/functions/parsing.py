"""Strict parsers for the numbers, timestamps and JSON strings found in payloads.

A plain cast is too lenient for data-quality checks: it accepts ``' 12 '``, ``'1e3'``, ``'NaN'`` and
``'12d'`` as numbers. These parsers validate the format first and return null if it does not match.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    when,
)

from plumbline.functions.logic import ColumnOrName, column
from plumbline.functions.records import first_match

_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_UTC_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"

# From the end of the previous match: capture the skipped text, then a number with a fraction or an exponent.
_NEXT_JSON_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
CORRUPT_RECORD_COLUMN = "_corrupt_record"
PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether a regular expression matches the entire string, including any trailing newline."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast a string that fully matches ``pattern``; null if it does not match or the cast fails."""
    return when(is_full_match(text, pattern), column(text).try_cast(data_type))


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an integer such as ``12`` or ``-3``."""
    return cast_if_matches(text, _INTEGER_PATTERN, data_type)


def parse_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a plain decimal such as ``1200`` or ``-0.5``."""
    return cast_if_matches(text, _DECIMAL_PATTERN, data_type)


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """A UTC time written like ``2024-01-30T08:15:00Z``."""
    return cast_if_matches(text, _UTC_TIMESTAMP_PATTERN, "timestamp")


def prevent_pushdown(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute an expensive column.

    Spark pushes a filter below a projection by inlining the projected expression, once per
    reference. It cannot push one through an explode, so this explodes a single-element array. Use it
    as a top-level expression in ``select`` or ``withColumn``.
    """
    return explode(array(value))


def build_string_schema(fields: Iterable[str], *extra_field_defs: str) -> str:
    """Build a struct schema with ``fields`` as strings, so that a type mismatch cannot fail a record's parse."""
    field_defs = [*(f"{name}: string" for name in fields), *extra_field_defs]
    return f"struct<{', '.join(field_defs)}>"


def quote_json_floats(json_text: ColumnOrName, prefix: str = "") -> Column:
    """Quote each JSON float literal, preserving its original text and prepending ``prefix``.

    Spark would otherwise parse it as a double and reformat it: 12345678.5 as 1.23456785E7, and 1e5 as 100000.0.
    """
    return regexp_replace(json_text, _NEXT_JSON_FLOAT_PATTERN, f'$1"{prefix}$2"')


def parse_strict_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse exactly one valid JSON value of ``data_type``; return null for any other input.

    Declare numeric fields as strings to preserve their original text for :func:`parse_number` to validate.

    ``from_json`` alone returns partial results for malformed input and ignores trailing content after
    the first value. Wrapping the input as the first element of a two-element array, followed by a
    sentinel field, detects both cases.
    """
    wrapped_json = concat(
        lit('{"body":['), quote_json_floats(text), lit(',null],"ended":true}')
    )
    schema = f"body array<{data_type}>, ended boolean, {CORRUPT_RECORD_COLUMN} string"
    parsed = array(
        from_json(wrapped_json, schema, STRICT_JSON_OPTIONS | PERMISSIVE_OPTIONS)
    )

    def is_valid(envelope: Column) -> Column:
        return (
            envelope["ended"]
            & envelope[CORRUPT_RECORD_COLUMN].isNull()
            & (size(envelope["body"]) == 2)
        )

    return get(first_match(parsed, is_valid)["body"], 0)
