"""Test JSON path profiling against a recursive traversal. Records are synthetic; some are deliberately malformed."""

import json
import random
from collections import Counter

from plumbline.plans.formats import json_path_drift, stored_json_values
from tests.helpers import multiset, frame, collect_rows
from tests.world import AS_OF, NOON, fact, json_page, landed_file, raw_file

TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}
STRINGS = ['""', '"7"', '"true"', '"{\\"a\\": [1]}"', '"\\\\"', '":"']
SCALARS = ["null", "true", "false", "-0", "12", "1.50", "1e400", *STRINGS]
NAMES = ['"a"', '"A"', '"a.a"', '""', '"\\u0061"', '"[\\"]: "', '"é"']


def random_json(rng, depth, kind=None):
    kind = kind or rng.choice(
        ["scalar", "scalar", "array", "object"] if depth else ["scalar"]
    )
    if kind == "scalar":
        return rng.choice(SCALARS)
    parts = [random_json(rng, depth - 1) for _ in range(rng.randrange(4))]
    if kind == "array":
        return f"[{' ,'.join(parts)}]"
    return (
        "{"
        + ",\n".join(
            rng.choice(NAMES) + rng.choice([":", " : "]) + part for part in parts
        )
        + "}"
    )


def walk_json_paths(value, path="$"):
    members = (
        [(f".{name}", child) for name, child in value.items()]
        if isinstance(value, dict)
        else []
    )
    elements = [("[]", child) for child in value] if isinstance(value, list) else []
    for segment, child in members + elements:
        yield path + segment, TYPES.get(type(child), "null")
        yield from walk_json_paths(child, path + segment)


def test_custom_column_profile_matches_recursive_traversal(world):
    rng = random.Random(1)
    valid_json = [
        *(random_json(rng, 5, "object") for _ in range(300)),
        '{"a":' * 200 + "[1]" + "}" * 200,
    ]
    invalid_json = [
        None,
        "",
        "[{}]",
        '"{}"',
        "7",
        '{"a": [1}',
        '{"a": 1} 2',
        '{"a": NaN}',
        '{"a": {"b": 01}}',
    ]
    df = frame(
        world.spark, "body string", [(text,) for text in valid_json + invalid_json]
    )
    profile_df = world.run(json_path_drift, table=df, json_column="body")

    paths_per_record = [list(walk_json_paths(json.loads(text))) for text in valid_json]
    occurrences = Counter(
        key for typed_paths in paths_per_record for key in typed_paths
    )
    record_counts = Counter(
        key for typed_paths in paths_per_record for key in set(typed_paths)
    )
    type_counts = Counter(path for path, kind in record_counts if kind != "null")
    assert collect_rows(profile_df) == multiset(
        *(
            (*key, count, record_counts[key], None, None, type_counts[key[0]] > 1)
            for key, count in occurrences.items()
        )
    )
    verdict = world.verdict(json_path_drift)
    assert (verdict["unreadable"], verdict["drifting_paths"]) == (
        len(invalid_json),
        sum(n > 1 for n in type_counts.values()),
    )


def test_fully_profiles_record_with_many_containers_and_quoted_brackets(world):
    record = {
        "Note": "[{" * 50_000,
        "Media": [{"Caption": "]}]}", "Sizes": [1.5]}] * 30_000,
    }
    df = frame(world.spark, "json string", [(json.dumps(record),)])
    assert collect_rows(
        world.run(json_path_drift, table=df), "path", "occurrences", "records"
    ) == multiset(
        *((path, 1, 1) for path in ("$.Note", "$.Media")),
        *(
            (f"$.Media[]{suffix}", 30_000, 1)
            for suffix in ("", ".Caption", ".Sizes", ".Sizes[]")
        ),
    )


def test_detects_type_drift_per_source_and_provider(world):
    world.add(
        "fact_listings",
        fact("1", rawjson='{"Price": 1}', dw_update_time=NOON),
        fact(None, rawjson='{"Price": 2.5}', dw_update_time=AS_OF),
        fact("2", rawjson='{"Price": "3"}', dw_update_time=None),
        fact("3", rawjson='{"Price": 4', provider="elm"),
    )
    world.add(
        "landed_files",
        json_page({"Price": 1}, {"Price": None}, '{"Price": true}', provider=None),
        landed_file("{"),
    )
    world.add(
        "landed_files",
        raw_file({"data": {"Tags": ["a", "b"]}}),
        json_page({"Name": "x"}, entity="agent"),
    )
    assert collect_rows(world.run(json_path_drift)) == multiset(
        ("warehouse", "oak", "$.Price", "number", 2, 2, NOON, AS_OF, True),
        ("warehouse", "oak", "$.Price", "string", 1, 1, None, None, True),
        ("feed", "", "$.Price", "number", 1, 1, NOON, NOON, False),
        ("feed", "", "$.Price", "null", 1, 1, NOON, NOON, False),
        ("raw", "oak", "$.data", "object", 1, 1, NOON, NOON, False),
        ("raw", "oak", "$.data.Tags", "array", 1, 1, NOON, NOON, False),
        ("raw", "oak", "$.data.Tags[]", "string", 2, 1, NOON, NOON, False),
    )
    assert collect_rows(world.output(json_path_drift, "unreadable")) == multiset(
        ("warehouse", "elm", 1), ("feed", "", 1), ("feed", "oak", 1)
    )
    assert not world.verdict(json_path_drift)["passed"]


def test_extracts_values_at_arbitrary_paths(world):
    world.add(
        "fact_listings",
        fact(
            "1",
            rawjson='{"Media": [{"Order": 1.50}, {}, {"Order": "two"}], "Note": null}',
        ),
    )
    world.add(
        "fact_listings", fact("2", rawjson='{"Media": 7}'), fact("3", rawjson="{")
    )
    values_df = world.run(
        stored_json_values, paths=["$.Media[].Order", "$.Media", "$.Note", "$.Absent"]
    )
    assert collect_rows(values_df.drop("provider")) == multiset(
        ("1", "$.Media[].Order", 1, "number", "1.50"),
        ("1", "$.Media[].Order", 2, "string", "two"),
        ("1", "$.Media", 1, "array", None),
        ("1", "$.Note", 1, "null", None),
        ("2", "$.Media", 1, "number", "7"),
    )
