"""JSON Schema ``format`` and ``pattern`` validation for string columns."""

import re

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import substring, when

from plumbline.functions.parsing import is_full_match

# Dates and times follow RFC 3339, hostnames RFC 1123, unquoted email addresses RFC 5322, and URI schemes
# and characters RFC 3986. All matching is case-insensitive.
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_PATTERN = (
    rf"{_HOUR_MINUTE_PATTERN}:([0-5][0-9]|60)(\.[0-9]+)?(z|[+-]{_HOUR_MINUTE_PATTERN})"
)
_DNS_LABEL_PATTERN = r"(?!-)[a-z0-9-]{1,63}+(?<!-)"
_HOSTNAME_PATTERN = rf"(?!.{{254}}){_DNS_LABEL_PATTERN}(?:\.{_DNS_LABEL_PATTERN})*+"
_EMAIL_ATOM_PATTERN = r"[a-z0-9!#$%&'*+/=?^_`{|}~-]++"
_OCTET_PATTERN = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
FORMATS = {
    "date": _DATE_PATTERN,
    "time": _TIME_PATTERN,
    "date-time": f"{_DATE_PATTERN}t{_TIME_PATTERN}",
    "hostname": _HOSTNAME_PATTERN,
    "email": rf"{_EMAIL_ATOM_PATTERN}(?:\.{_EMAIL_ATOM_PATTERN})*+@{_HOSTNAME_PATTERN}",
    "ipv4": rf"{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}",
    "uri": r"[a-z][a-z0-9+.-]*+:(?:[a-z0-9._~:/?#\[\]@!$&'()*+,;=-]++|%[0-9a-f]{2})*+",
}

_ESCAPE_CLASS_OR_END = re.compile(r"\\.|\[(?:\\.|[^\]\\])*\]|\$")


def has_format(text: Column, format_name: str) -> Column:
    """Check a string against one of the :data:`FORMATS`; dates must be valid calendar dates. Null for null input."""
    matches_pattern = is_full_match(text, f"(?i){FORMATS[format_name]}")
    if format_name not in ("date", "date-time"):
        return matches_pattern
    return when(
        matches_pattern, substring(text, 1, 10).try_cast("date").isNotNull()
    ).otherwise(matches_pattern)


def has_match(text: Column, pattern: str) -> Column:
    """Check whether a string contains a match. Unlike in Java, ``$`` does not match before a trailing newline."""
    return text.rlike(
        _ESCAPE_CLASS_OR_END.sub(
            lambda match: r"\z" if match[0] == "$" else match[0], pattern
        )
    )


def is_pattern(spark: SparkSession, pattern: str) -> bool:
    """Check up front whether a regular expression compiles; Spark would only compile it when evaluating a string."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True
