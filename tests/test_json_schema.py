"""Test JSON Schema keywords and validation gates loaded from schema files. All records are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, map_values, transform

from plumbline.functions.json_values import canonical, parse_json_object
from plumbline.functions.string_formats import FORMATS, has_format
from plumbline.operators.json_schema import validate_schemas
from plumbline.plans.formats import schema_gate_validation
from plumbline.sources.schema_files import SchemaError, SchemaFiles
from tests.helpers import multiset, evaluate, frame, plan, collect_rows
from tests.world import AS_OF, fact

# Each case is (schema for property "v", {JSON value: expected violations}). A violation is a keyword plus its subpath.
CASES = [
    ({"type": "integer"}, {"2": "", "2.0": "", "1e2": "", "2.5": "type"}),
    ({"type": "integer"}, {'"2"': "type", "true": "type", "null": "type"}),
    (
        {"type": ["null", "array"]},
        {"null": "", "[]": "", '"[]"': "type", '"null"': "type", "{}": "type"},
    ),
    (
        {"type": "string"},
        {'""': "", '"{\\"a\\": 1}"': "", '"true"': "", "1": "type", "false": "type"},
    ),
    (
        {"enum": ["a", 1, None]},
        {
            '"a"': "",
            "1.0": "",
            "null": "",
            '"A"': "enum",
            '"1"': "enum",
            "true": "enum",
        },
    ),
    (
        {"const": False},
        {
            "false": "",
            "0": "const",
            '"false"': "const",
            "null": "const",
            "[false]": "const",
        },
    ),
    (
        {"minimum": 1, "maximum": 2},
        {"1": "", "2": "", "0.5": "minimum", "1e400": "maximum", '"0"': "", "null": ""},
    ),
    (
        {"exclusiveMinimum": 1, "exclusiveMaximum": 2},
        {"1": "exclusiveMinimum", "2": "exclusiveMaximum", "1.5": ""},
    ),
    (
        {"minLength": 1, "maxLength": 2},
        {'""': "minLength", '"😀\\u00e9"': "", '"abc"': "maxLength", "12345": ""},
    ),
    ({"pattern": "b+c"}, {'"abbcd"': "", '"ac"': "pattern", "7": ""}),
    (
        {"minItems": 1, "maxItems": 2},
        {"[]": "minItems", "[null]": "", "[1, 2, 3]": "maxItems", "{}": ""},
    ),
    (
        {"items": {"items": {"minimum": 1}}},
        {"[[1], 0, [1, 0, 0]]": "minimum/2/1 minimum/2/2", "0": ""},
    ),
    (
        {"contains": {"const": 1}},
        {"[0, 1]": "", "[]": "contains", "[null]": "contains", "2": ""},
    ),
    (
        {"required": ["a", "a", "b/~"]},
        {
            '{"a": null, "b/~": 1}': "",
            '{"A": 1}': "required/a required/b~1~0",
            "[]": "",
        },
    ),
    (
        {"properties": {"a": {"type": "number"}}},
        {"{}": "", '{"a": null}': "type/a", '{"a": "x", "a": 1}': ""},
    ),
    (
        {"properties": {"a": True}, "additionalProperties": False},
        {'{"a": 1, "b": 1}': "additionalProperties/b"},
    ),
    ({"additionalProperties": {"maximum": 1}}, {'{"a": 1, "b": 2}': "maximum/b"}),
    (
        {"minProperties": 1, "maxProperties": 1},
        {"{}": "minProperties", '{"a": 1, "b": 2}': "maxProperties", "1": ""},
    ),
    (
        {"anyOf": [{"type": "null"}, {"minimum": 2}]},
        {"null": "", "2": "", "1": "anyOf"},
    ),
    (
        {"oneOf": [{"minimum": 1}, {"minimum": 2}]},
        {"0": "oneOf", "1": "", "2": "oneOf"},
    ),
    (
        {"allOf": [{"minimum": 1}, {"minimum": 2, "type": "integer"}]},
        {"0.5": "minimum type", "2": ""},
    ),
    ({"not": {"type": "null"}}, {"null": "not", "0": ""}),
    (
        {"if": {"type": "string"}, "then": {"minLength": 1}, "else": False},
        {'"a"': "", '""': "minLength", "1": "else"},
    ),
    (
        {"multipleOf": 0.01},
        {
            "19.99": "",
            "-7e2": "",
            "0": "",
            "1.005": "multipleOf",
            "1e-30": "multipleOf",
            '"1"': "",
        },
    ),
    (
        {"multipleOf": 2},
        {
            "9007199254740993": "multipleOf",
            "1e30": "",
            "4.0": "",
            "[3]": "",
            "true": "",
        },
    ),
    ({"pattern": r"^[$\d]\$?$"}, {'"1"': "", '"$$"': "", '"1\\n"': "pattern"}),
    (
        {"format": "date"},
        {'"2024-02-29"': "", '"2023-02-29"': "format", "20240229": "", "null": ""},
    ),
    (
        {"enum": [[1, None], 2]},
        {
            "[1.0, null]": "",
            "2": "",
            "[1]": "enum",
            "[null, 1]": "enum",
            "null": "enum",
        },
    ),
    (
        {"const": {"a": []}},
        {
            '{"a": []}': "",
            '{"a": {}}': "const",
            '{"a": [], "b": 1}': "const",
            "{}": "const",
        },
    ),
    (
        {"uniqueItems": True},
        {
            '[1, "1", true, null, [1]]': "",
            "[1, 1.0]": "uniqueItems",
            "[]": "",
            '"aa"': "",
        },
    ),
    ({"uniqueItems": False, "additionalItems": False}, {"[1, 1]": ""}),
    ({"items": [{"minimum": 1}, False]}, {"[1]": "", "[0, 0, 0]": "minimum/0 items/1"}),
    (
        {"items": [True], "additionalItems": False},
        {"[0]": "", "[0, null]": "additionalItems/1"},
    ),
    (
        {
            "patternProperties": {"^a": {"minimum": 1}, "b$": False},
            "additionalProperties": False,
        },
        {
            '{"a1": 1}': "",
            '{"ab": 0, "c": 1}': "minimum/ab patternProperties/ab additionalProperties/c",
            "1": "",
        },
    ),
    (
        {"propertyNames": {"maxLength": 1}},
        {'{"1": 0, "": 0}': "", '{"12": 0}': "propertyNames/12", "[]": ""},
    ),
    (
        {"dependencies": {"a": ["b"]}},
        {'{"a": 1, "b": null}': "", '{"b": 1}': "", '{"a": null}': "dependencies/b"},
    ),
    (
        {"dependencies": {"a": {"required": ["b"]}, "c": False}},
        {'{"a": 1}': "required/b", '{"c": 1}': "dependencies"},
    ),
]

# Valid and invalid strings for each format.
FORMAT_CASES = {
    "date": (["2024-01-31"], ["2024-1-31", "2024-04-31", "2024-01-31\n"]),
    "time": (["08:15:00Z", "23:59:60.5+00:00"], ["08:15:00", "24:00:00Z"]),
    "date-time": (
        ["2024-01-30t08:15:00z", "2024-01-30T08:15:00-08:00"],
        ["2024-13-30T08:15:00Z", "2024-01-30"],
    ),
    "hostname": (
        ["Feeds.example", "a-1"],
        ["-a", "a-.example", "a..example", "a" * 64, "a." * 127 + "a"],
    ),
    "email": (
        ["a.b+c@feeds.example", "a." * 50_000 + "a@example"],
        ["a..b@example", "a b@example", "a@", "@example"],
    ),
    "ipv4": (["192.0.2.255"], ["192.0.2.256", "192.0.2", "192.0.2.01"]),
    "uri": (
        ["https://photos.example/1%20a.jpg?w=2", "data:" + "a%20" * 50_000],
        ["/1.jpg", "a:b c", "a:%2"],
    ),
}


def test_validates_every_keyword(spark):
    data = [
        (case, f'{{"v": {text}}}', expected[text])
        for case, (_, expected) in enumerate(CASES)
        for text in expected
    ]
    df = frame(spark, "case int, text string, wanted string", data)
    schemas = [
        (col("case") == case, {"properties": {"v": schema}})
        for case, (schema, _) in enumerate(CASES)
    ]
    validated_df = validate_schemas(df, parse_json_object("text"), {"only": schemas})
    assert "Python" not in plan(validated_df) and "Exchange" not in plan(validated_df)
    for row in validated_df.collect():
        actual = " ".join(
            violation.keyword + violation.path.removeprefix("/v")
            for violation in row.breaches
        )
        assert (row.text, actual, row.gate) == (
            row.text,
            row.wanted,
            "only" if row.wanted else None,
        )


@pytest.mark.parametrize("name", FORMATS)
def test_validates_string_formats(spark, name):
    valid, invalid = FORMAT_CASES[name]
    actual = evaluate(
        spark,
        has_format(col("text"), name),
        "text string",
        [(text,) for text in [*valid, *invalid, None]],
    )
    assert actual == [True] * len(valid) + [False] * len(invalid) + [None]


def test_canonical_forms_match_iff_values_are_equal(spark):
    rng = random.Random(1)
    numbers = ["2", "2.0", "20e-1", "0", "-0.0", str(2**60), str(2**60 + 1)]
    scalars = [*numbers, "null", "true", '"true"', '"2"', '"array"']

    def generate_json(depth):
        kind = rng.choice("s[{" if depth else "s")
        size = rng.randrange(3)
        if kind == "[":
            return f"[{', '.join(generate_json(depth - 1) for _ in range(size))}]"
        if kind == "{":
            names = rng.sample(['"0"', '"a"', '"a/1/a"'], size)
            return (
                "{"
                + ", ".join(f"{name}: {generate_json(depth - 1)}" for name in names)
                + "}"
            )
        return rng.choice(scalars)

    json_values = [
        '[{"a": [2], "b": 0}]',
        '[{"b": 0, "a": 1, "a": [2.0]}]',
        *{generate_json(3) for _ in range(1_500)},
    ]
    df = frame(spark, "text string", [(f'{{"v": {text}}}',) for text in json_values])
    canonical_col = transform(map_values(parse_json_object("text")), canonical)[0]
    pairs = [
        (json.loads(text), canonical_form)
        for text, canonical_form in df.select("text", canonical_col).collect()
    ]
    assert all(
        (left == right) == (left_form == right_form)
        for left, left_form in pairs
        for right, right_form in pairs
    )


def schema_files(**files):
    return SchemaFiles(
        {name: json.dumps(content) for name, content in files.items()}.get
    )


def test_resolves_refs_within_and_across_files():
    files = {
        "oak/gate": {
            "items": {"$ref": "#/definitions/a~1b"},
            "definitions": {"a/b": {"$ref": "../shared#/anyOf/1"}},
        },
        "shared": {
            "$id": "shared",
            "anyOf": [False, {"not": {"$ref": "the%20end", "title": "Ignored"}}],
        },
        "the end": {
            "$schema": "http://json-schema.org/draft-07/schema#",
            "properties": {"title": {"const": 1}},
        },
    }
    assert schema_files(**files).load("oak/gate") == {
        "items": {"not": {"properties": {"title": {"const": 1}}}}
    }


@pytest.mark.parametrize(
    "schema, complaint",
    [
        ({"$ref": "absent"}, "cannot resolve"),
        ({"$ref": "#/definitions/absent"}, "cannot resolve"),
        ({"$ref": "#anchor"}, "cannot resolve"),
        ({"items": {"$ref": "#"}}, "refers to itself"),
        (
            {"$ref": "#/definitions/a", "minimum": 1, "definitions": {"a": {}}},
            "cannot be checked",
        ),
        ({"anyOf": [{"format": "idn-email"}]}, "cannot be checked: format"),
        ({"multipleOf": 0}, "cannot be checked"),
        ({"multipleOf": 1e-19}, "cannot be checked"),
        ({"dependencies": {"a": {"$ref": "absent"}}}, "cannot resolve"),
        ({"dependencies": {"a": [1]}}, "where a schema must be"),
        (
            {"patternProperties": {"a": {"uniqueItems": 1}}},
            "cannot be checked: uniqueItems",
        ),
        ({"properties": {"a": {"minimun": 1}}}, "cannot be checked: minimun"),
        ({"minimum": "1"}, "cannot be checked"),
        ({"exclusiveMinimum": True}, "cannot be checked"),
        ({"type": "float"}, "cannot be checked"),
        ({"enum": 1}, "cannot be checked"),
        ({"items": [1]}, "where a schema must be"),
    ],
)
def test_rejects_invalid_or_unsupported_schemas(schema, complaint):
    with pytest.raises(SchemaError, match=complaint):
        schema_files(gate=schema).load("gate")


def fact_with_raw_json(listing_id, extra_fields="", **overrides):
    fields = '"ListingId": null, "StateOrProvince": "Ca", "OriginalListPrice": 30000, "UnparsedAddress": "1 Main St"'
    return fact(listing_id, rawjson=f"{{{fields}{extra_fields}}}", **overrides)


def test_validates_records_against_default_schemas(world):
    invalid_json = [None, "", "[]", '"{}"', '{"a": 1', '{"a": 1} {}', "{'a': 1}"]
    world.add(
        "fact_listings",
        *(fact(f"unreadable {i}", rawjson=text) for i, text in enumerate(invalid_json)),
        fact("fine", rawjson="superseded"),
        fact_with_raw_json(
            "fine",
            ', "PropertySubType": null, "Parking": {"Spaces": 2.0}',
            dw_update_time=AS_OF,
        ),
        fact_with_raw_json(
            "last name counts", ', "STATEORPROVINCE": "NV", "Heating": 1'
        ),
        fact_with_raw_json(
            "nested",
            ', "Heating": ["Stove", "stove"], "Parking": {"spaces": 1}, "PropertySubType": ""',
        ),
    )
    assert collect_rows(world.run(schema_gate_validation).drop("provider")) == multiset(
        *(
            (f"unreadable {i}", "basic", "", "unreadable")
            for i in range(len(invalid_json))
        ),
        ("last name counts", "basic", "/stateorprovince", "enum"),
        ("nested", "mark", "/heating/1", "enum"),
        ("nested", "mark", "/parking/Spaces", "required"),
        ("nested", "mark", "/propertysubtype", "anyOf"),
    )
    assert collect_rows(
        world.output(schema_gate_validation, "records/disposition=accepted"),
        "listing_id",
    ) == multiset(("fine",))
    rejected_df = world.output(
        schema_gate_validation, "records/disposition=rejected"
    ).drop("provider", "rawjson")
    assert (
        "last name counts",
        "basic",
        (("/stateorprovince", "enum"),),
    ) in collect_rows(rejected_df)
    assert world.verdict(schema_gate_validation)["checked"] == 10


def test_provider_schemas_override_defaults(world, tmp_path):
    files = {
        "basic.json": True,
        "mark.json": {"required": ["a"]},
        "elm/mark.json": {"not": {"$ref": "../mark.json"}},
    }
    (tmp_path / "elm").mkdir()
    for name, schema in files.items():
        (tmp_path / name).write_text(json.dumps(schema))
    for provider_code in ("oak", "elm"):
        world.add(
            "fact_listings",
            *(
                fact(text, rawjson=text, provider=provider_code)
                for text in ("{}", '{"A": 1}')
            ),
        )
    assert collect_rows(
        world.run(schema_gate_validation, schema_dir=str(tmp_path))
    ) == multiset(
        ("oak", "{}", "mark", "/a", "required"), ("elm", '{"A": 1}', "mark", "", "not")
    )
    (tmp_path / "elm" / "basic.json").write_text('{"$ref": "lost.json"}')
    with pytest.raises(SchemaError, match="elm/lost.json"):
        world.run(schema_gate_validation, schema_dir=str(tmp_path))


@pytest.mark.parametrize(
    "text",
    ['{"not": {"pattern": "("}}', '{"patternProperties": {"[": true}}', '{"type": '],
)
def test_error_names_invalid_schema_file_even_if_unused(world, tmp_path, text):
    (tmp_path / "basic.json").write_text("false")
    (tmp_path / "mark.json").write_text(text)
    with pytest.raises(SchemaError, match="mark.json"):
        world.run(schema_gate_validation, schema_dir=str(tmp_path))
