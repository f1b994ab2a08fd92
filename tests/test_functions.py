"""Tests for column expressions. All malformed inputs are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    lit,
    struct,
    to_json,
    unix_millis,
)

from plumbline.functions.clock import (
    format_local_timestamp,
    parse_time_of_day,
    parse_local_timestamp,
    time_label,
)
from plumbline.functions.logic import (
    is_null_or_not_in,
    all_matching_labels,
    first_matching_label,
    percent,
)
from plumbline.functions.parsing import (
    parse_utc_timestamp,
    parse_strict_json,
    parse_number,
    parse_integer,
)
from plumbline.functions.records import (
    get_field_names,
    get_field_value,
    replace_fields,
    upsert_fields,
    find_non_increasing,
    deduplicate_map_keys,
)
from plumbline.functions.text import first_non_empty, collapse_spaces
from plumbline.functions.times import (
    epoch_millis_to_date,
    in_window,
    date_to_epoch_millis,
    to_utc_date,
)
from tests.helpers import evaluate, settings


def assert_evaluates_to(spark, expression, cases):
    actual = evaluate(spark, expression, "text string", [(text,) for text in cases])
    assert dict(zip(cases, actual, strict=True)) == cases


def test_numbers_must_be_plain_decimals(spark):
    invalid = dict.fromkeys(
        [None, "", " 12", "12\n", "1e3", "NaN", "12d", "1,200", "n/a"]
    )
    assert_evaluates_to(
        spark,
        parse_number("text"),
        {"1200": 1200.0, "-0.5": -0.5, "007": 7.0} | invalid,
    )
    assert_evaluates_to(
        spark,
        parse_integer("text"),
        {"12": 12, "1.5": None, "99999999999": None} | invalid,
    )


def test_json_numbers_preserve_original_notation(spark):
    price = parse_number(parse_strict_json("text", "struct<price: string>")["price"])
    cases = {
        "12345678.5": 12345678.5,
        "0.00001": 0.00001,
        '"250"': 250.0,
        '"1e3"': None,
        "true": None,
    }
    cases |= dict.fromkeys(
        ['"1.5E7"', "1.5E7", "1e5", "-2.5e-1", "01.5", "1.", '"a \\" 1.5, b"']
    )
    assert_evaluates_to(
        spark, price, {f'{{"price": {text}}}': value for text, value in cases.items()}
    )


def test_utc_timestamps_require_exact_format(spark):
    invalid = [
        "2024-01-30",
        "2024-01-30 08:15:00",
        "2024-02-30T08:15:00Z",
        "2024-01-30T24:00:00Z",
        "now",
    ]
    valid = {"2024-01-30T08:15:00Z": datetime(2024, 1, 30, 8, 15, tzinfo=UTC)}
    assert_evaluates_to(
        spark, parse_utc_timestamp("text"), valid | dict.fromkeys(invalid)
    )


def test_json_must_be_a_single_complete_value(spark):
    malformed = [
        '{"a": "x"',
        '{"a": "x"} tail',
        '{"a": "x"}}',
        '{"a": "x"},"b":1',
        '{"a": "x"},null',
        '{"a": "x"}],"b":[1',
        '{"a": "x", 1.5: 2}',
        '{"a": "x"}{"a": "y"}',
        "{'a': 'x'}",
        "[]",
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        parse_strict_json("text", "struct<a: string>"),
        {' {"a": "x"}\n': {"a": "x"}} | dict.fromkeys(malformed),
    )


def test_parses_local_timestamps(spark):
    valid = {
        "2024-02-03 13:00:59": "2024-02-03 13:00",
        "2024-02-03T13:00:00.250": "2024-02-03 13:00",
        "2024-02-03": "2024-02-03 00:00",
        "02/03/2024": "2024-02-03 00:00",
        "2024-03-10 02:30:00": "2024-03-10 02:30",
    }
    invalid = [
        "2024-02-30",
        "13/02/2024",
        "2024-02-03 25:00:00",
        "2024-2-3",
        "2024",
        "TBD",
        "",
        None,
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_evaluates_to(
            spark,
            format_local_timestamp(parse_local_timestamp("text")),
            valid | dict.fromkeys(invalid),
        )


def test_parses_time_of_day(spark):
    one_pm = dict.fromkeys(["13:00", "13:00:59", "1:00PM", "01:00PM", "1:00 pm"], 780)
    invalid = dict.fromkeys(
        ["25:00", "13:60", "13:00PM", "0:30AM", "noon", "1", "", None]
    )
    assert_evaluates_to(
        spark,
        parse_time_of_day("text"),
        one_pm | {"12:30AM": 30, "12:30PM": 750, "9:05": 545} | invalid,
    )


def test_time_range_shows_shared_am_pm_suffix_once(spark):
    cases = {
        ("13:00", "16:00"): "1:00-4:00PM",
        ("09:00", "11:30"): "9:00-11:30AM",
        ("11:00", "14:00"): "11:00AM-2:00PM",
        ("00:30", "09:05"): "12:30-9:05AM",
        ("12:00", "1:00PM"): "12:00-1:00PM",
        ("noon", "16:00"): None,
    }
    label = time_label(parse_time_of_day("opens"), parse_time_of_day("closes"))
    assert evaluate(spark, label, "opens string, closes string", list(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("closed", "inside"),
    [
        ("neither", [False, True, False, False]),
        ("both", [True, True, True, False]),
        ("left", [True, True, False, False]),
        ("right", [False, True, True, False]),
    ],
)
def test_window_bounds(spark, closed, inside):
    start, middle, end = (datetime(2024, 1, day, tzinfo=UTC) for day in (1, 2, 3))
    timestamps = [(start,), (middle,), (end,), (None,)]
    assert (
        evaluate(spark, in_window("at", start, end, closed), "at timestamp", timestamps)
        == inside
    )


def test_date_conversions_ignore_session_time_zone_and_dst(spark):
    conversions = struct(
        to_utc_date("at").alias("utc"),
        epoch_millis_to_date(unix_millis("at"), timedelta(hours=-8)).alias("fixed"),
        date_to_epoch_millis(to_utc_date("at")).alias("midnight"),
    )
    timestamps = [
        (datetime(2024, 7, 1, 7, 30, tzinfo=UTC),),
        (datetime(1969, 12, 31, 23, tzinfo=UTC),),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        assert evaluate(spark, conversions, "at timestamp", timestamps) == [
            {
                "utc": date(2024, 7, 1),
                "fixed": date(2024, 6, 30),
                "midnight": 1_719_792_000_000,
            },
            {
                "utc": date(1969, 12, 31),
                "fixed": date(1969, 12, 31),
                "midnight": -86_400_000,
            },
        ]


def test_text_normalization(spark):
    assert_evaluates_to(
        spark,
        collapse_spaces("text"),
        {"  1   Main St ": "1 Main St", "\ta\t\tb": "\ta\t\tb", None: None},
    )
    assert_evaluates_to(
        spark,
        first_non_empty("text", lit("next")),
        {"": "next", None: "next", " ": " "},
    )


def test_nulls_pass_document_store_exclusion_filter(spark):
    assert_evaluates_to(
        spark, is_null_or_not_in("text", "OWN"), {"OWN": False, "MLS": True, None: True}
    )


def test_labels_follow_condition_order(spark):
    conditions = {"big": col("n") > 5, "odd": col("n") % 2 == 1}
    numbers = [(7,), (1,), (2,), (None,)]
    assert evaluate(
        spark, first_matching_label(conditions, "none"), "n int", numbers
    ) == ["big", "odd", "none", "none"]
    assert evaluate(spark, all_matching_labels(conditions), "n int", numbers) == [
        ["big", "odd"],
        ["odd"],
        [],
        [],
    ]


def test_percent_is_null_for_zero_denominator(spark):
    assert evaluate(
        spark, percent("part", "whole"), "part int, whole int", [(1, 4), (0, 0)]
    ) == [25.0, None]


def test_duplicate_field_names_resolve_to_last_value(spark):
    record = from_json("text", "map<string, string>")
    city = get_field_value(record, get_field_names(record, fold_case=True), lit("city"))
    cases = {
        '{"city": "a", "CITY": "b"}': "b",
        '{"City": "a", "city": null}': None,
        '{"zip": "1"}': None,
    }
    assert_evaluates_to(spark, city, cases | {"{}": None, None: None})


def test_replace_and_upsert_preserve_other_fields(spark):
    text = '{"id": "old", "id": "1", "pool": false, "note": null, "rooms": [{"size": 12345678.5}]}'
    record = deduplicate_map_keys(from_json("text", "map<string, variant>"))
    updates = {"id": lit("2"), "status": lit("Closed")}
    updated_records = array(
        to_json(replace_fields(record, updates)),
        to_json(upsert_fields(record, updates)),
    )
    replaced, upserted = map(
        json.loads, evaluate(spark, updated_records, "text string", [(text,)])[0]
    )
    assert replaced == json.loads(text) | {"id": "2"}
    assert upserted == replaced | {"status": "Closed"}


def test_series_values_must_exceed_running_maximum(spark):
    cases = {
        (91, 95): (0, None),
        (90, 95): (1, 1),
        (91, 91): (1, 2),
        (99, 92, 95, 100): (2, 2),
        (None, 95, None, 94): (1, 4),
        (): (0, None),
        None: (0, None),
    }
    results = evaluate(
        spark,
        find_non_increasing("chances", 90),
        "chances array<double>",
        [(series,) for series in cases],
    )
    assert [(result["count"], result["first"]) for result in results] == list(
        cases.values()
    )
