"""Decoders that parse a DataFrame of JSON, XML or CSV file contents into records.

File contents are read from ``payload``; all other columns are passed through. Decoding is a narrow
transformation (no shuffle) and parses each payload once.

Nothing is dropped silently. Each decoder emits one row per record, with a 1-based ``record_no``,
and one row with a null ``record_no`` per unreadable file. ``reject_reason`` is null for valid
records; the raw text of a rejected line is preserved in ``rejected_text``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    from_csv,
    from_json,
    from_xml,
    length,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    split,
    transform,
    when,
)

from plumbline.functions.logic import first_matching_label
from plumbline.functions.parsing import (
    CORRUPT_RECORD_COLUMN,
    PERMISSIVE_OPTIONS,
    STRICT_JSON_OPTIONS,
    prevent_pushdown,
    parse_strict_json,
    parse_integer,
)
from plumbline.functions.records import array_length
from plumbline.functions.text import blank_to_null

REJECTION_COLUMNS = ["reject_reason", "rejected_text"]

RowCheck = Callable[[Column], Column]

_XML_PAGE_SCHEMA = f"COUNT struct<_Records: string>, COLUMNS string, DATA array<string>, {CORRUPT_RECORD_COLUMN} string"

# Trimming would strip the leading and trailing tabs, losing any empty first or last field.
_XML_OPTIONS = {"ignoreSurroundingSpaces": "false"} | PERMISSIVE_OPTIONS

# The XML reader stops at the end of the root element and would ignore a second page after it.
_TEXT_AFTER_ROOT = r"</RETS>\s*(?!<!--|<\?)\S"

# The CSV reader fails the whole job on a line with more fields than this, so lines long enough
# to exceed the limit have their field count checked before parsing.
_MAX_CSV_FIELDS = 20_480
_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,])'
_CSV_OPTIONS = {"escape": '"', "maxColumns": str(_MAX_CSV_FIELDS)} | PERMISSIVE_OPTIONS


def is_rejected() -> Column:
    """Return whether a decoded row represents an unreadable file or a rejected line."""
    return col("reject_reason").isNotNull()


def filter_accepted(decoded_df: DataFrame) -> DataFrame:
    """Filter decoder output to valid records and drop the rejection columns."""
    return decoded_df.filter(~is_rejected()).drop(*REJECTION_COLUMNS)


def with_disposition(decoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` for storage, along with the lineage, rejection and ``disposition`` columns.

    The disposition is ``decoded`` or ``quarantined``. Partitioning by it allows valid and quarantined
    records to be written in a single pass over the payloads.
    """
    disposition = when(is_rejected(), "quarantined").otherwise("decoded")
    output_columns = dict.fromkeys(
        ["file_path", "record_no", *columns, *REJECTION_COLUMNS]
    )
    return decoded_df.select(*output_columns, disposition.alias("disposition"))


def is_decoded() -> Column:
    """Return whether a stored row is a valid record."""
    return col("disposition") == "decoded"


def _passthrough_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "payload"]


def _is_empty_payload() -> Column:
    return col("payload") == ""


def _parse_json_records(json_strings: Column, record_type: str) -> Column:
    if record_type == "string":
        return json_strings
    return transform(
        json_strings, lambda text: from_json(text, record_type, STRICT_JSON_OPTIONS)
    )


def parse_json_pages(files: DataFrame, record_type: str) -> DataFrame:
    """One row per ``{"@odata.count": n, "value": [...]}`` page.

    Adds ``declared_total``, ``records`` and ``page_fault``. If a page does not fit ``record_type``
    as a whole, its records are parsed one by one, so that a mistyped field spoils nothing else.
    """

    def parse_page(element_type: str) -> Column:
        return parse_strict_json(
            "payload",
            f"struct<`@odata.count`: string, Message: string, value: array<{element_type}>>",
        )

    typed_page = col("_typed")
    untyped_page = col("_loose")
    parsed_df = files.withColumn("_typed", parse_page(record_type)).withColumn(
        "_loose", when(typed_page.isNull(), parse_page("string"))
    )
    page_error = first_matching_label(
        {
            "empty_file": _is_empty_payload(),
            "malformed": typed_page.isNull() & untyped_page.isNull(),
            "error_reply": coalesce(
                typed_page["Message"], untyped_page["Message"]
            ).isNotNull(),
            "no_records": typed_page["value"].isNull() & untyped_page["value"].isNull(),
        }
    )
    declared_total = coalesce(typed_page["@odata.count"], untyped_page["@odata.count"])
    records = coalesce(
        typed_page["value"], _parse_json_records(untyped_page["value"], record_type)
    )
    return parsed_df.select(
        *_passthrough_columns(files),
        parse_integer(declared_total, "bigint").alias("declared_total"),
        when(page_error.isNull(), records).alias("records"),
        page_error.alias("page_fault"),
    )


def parse_json_arrays(files: DataFrame, record_type: str) -> DataFrame:
    """Parse each file as a JSON array, returning one row per file with ``records`` and ``page_fault``."""
    records = coalesce(
        parse_strict_json("payload", f"array<{record_type}>"),
        _parse_json_records(parse_strict_json("payload", "array<string>"), record_type),
    )
    page_error = first_matching_label(
        {"empty_file": _is_empty_payload(), "malformed": col("records").isNull()}
    )
    return files.withColumn("records", records).select(
        *_passthrough_columns(files), "records", page_error.alias("page_fault")
    )


def _split_tab_fields(text: Column) -> Column:
    prefix_len = text.startswith("\t").cast("int")
    suffix_len = text.endswith("\t").cast("int")
    return split(
        text.substr(prefix_len + 1, length(text) - prefix_len - suffix_len), "\t"
    )


def xml_pages(files: DataFrame) -> DataFrame:
    """Parse each XML page of tab-delimited ``COLUMNS`` and ``DATA`` elements into one row.

    Adds ``declared_total``, ``header``, ``records`` (field arrays, with empty fields as null) and
    ``page_fault``. At most one tab is stripped from each end, preserving empty first and last fields.
    """
    page = col("_page")
    page_error = first_matching_label(
        {
            "empty_file": _is_empty_payload(),
            "malformed": page[CORRUPT_RECORD_COLUMN].isNotNull()
            | col("payload").rlike(_TEXT_AFTER_ROOT),
            "error_reply": page["COLUMNS"].isNull(),
        }
    )
    rows = transform(
        page["DATA"], lambda text: transform(_split_tab_fields(text), blank_to_null)
    )
    records = when(col("page_fault").isNull(), rows)
    return (
        files.withColumn("_page", from_xml("payload", _XML_PAGE_SCHEMA, _XML_OPTIONS))
        .withColumn("page_fault", page_error)
        .select(
            *_passthrough_columns(files),
            parse_integer(page["COUNT"]["_Records"], "bigint").alias("declared_total"),
            _split_tab_fields(page["COLUMNS"]).alias("header"),
            records.alias("records"),
            "page_fault",
        )
    )


def width_of_header(fields: Column) -> Column:
    """Return a reject reason if the row's field count differs from the header's, otherwise null."""
    return when(array_length(fields) != array_length("header"), "wrong_width")


def require_min_fields(min_fields: Column | int) -> RowCheck:
    """Build a row check that requires ``min_fields`` positional fields; extra fields are allowed."""
    return lambda fields: when(array_length(fields) < min_fields, "too_short")


def explode_page_records(
    pages_df: DataFrame, row_check: RowCheck | None = None
) -> DataFrame:
    """Explode pages into ``record_no`` and ``record``, optionally validating field arrays with ``row_check``."""
    index, record = col("_index"), col("record")
    exploded_df = pages_df.select(
        "*", posexplode_outer("records").alias("_index", "record")
    )
    row_error = rejected_text = lit(None).cast("string")
    if row_check is not None:
        row_error = row_check(record)
        rejected_text = when(row_error.isNotNull(), array_join(record, "\t", ""))
    # The reject reason depends on the exploded index, so filters on it cannot be pushed below
    # the explode, where they would parse the payload a second time.
    reject_reason = when(index.isNull(), col("page_fault")).otherwise(row_error)
    return (
        exploded_df.filter(index.isNotNull() | col("page_fault").isNotNull())
        .withColumns(
            {
                "record_no": index + 1,
                "reject_reason": reject_reason,
                "rejected_text": rejected_text,
            }
        )
        .drop("_index", "records", "page_fault")
    )


def parse_csv_records(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each CSV line after the header into a row with a string column for each of ``fields``.

    Lines end in LF or CRLF, and quotes inside quoted fields are escaped by doubling. Empty fields
    become null. Blank lines and lines with the wrong field count are rejected.
    """
    line = col("_line")
    row = col("_row")
    record_no = col("record_no")
    lines = split(regexp_replace("payload", r"\r?\n\z|\r\z", ""), r"\r?\n")
    schema = ", ".join(f"{name} string" for name in [*fields, CORRUPT_RECORD_COLUMN])
    delimiter_count = regexp_count(regexp_replace(line, _QUOTED_FIELD, ""), lit(","))
    is_parsable = (line != "") & (
        (octet_length(line) < _MAX_CSV_FIELDS) | (delimiter_count < len(fields))
    )
    parsed_row = from_csv(when(is_parsable, line), schema, _CSV_OPTIONS)
    is_malformed = row.isNull() | row[CORRUPT_RECORD_COLUMN].isNotNull()
    return (
        files.select(
            *_passthrough_columns(files),
            _is_empty_payload().alias("_blank"),
            posexplode(lines).alias("record_no", "_line"),
        )
        .filter((record_no > 0) | col("_blank"))
        .withColumn("_row", prevent_pushdown(parsed_row))
        .select(
            *_passthrough_columns(files),
            when(record_no > 0, record_no).alias("record_no"),
            *[row[name].alias(name) for name in fields],
            first_matching_label(
                {"empty_file": record_no == 0, "wrong_width": is_malformed}
            ).alias("reject_reason"),
            when(is_malformed, line).alias("rejected_text"),
        )
    )
