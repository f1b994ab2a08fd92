"""JSON Schema validation as Column expressions that report the path and keyword of each violation.

Paths are JSON pointers such as ``/parking/Spaces`` or ``/heating/0``; the root has the empty path.
As in the standard, type-specific keywords ignore values of other types. Patterns are Java
regular expressions. Numbers are compared as doubles, but divided as decimals, so 19.99 is a multiple of 0.01.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    length,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from plumbline.functions.json_values import (
    canonical,
    as_decimal,
    as_json_array,
    json_type,
    as_json_object,
    as_double,
    as_string,
    encode_string_value,
)
from plumbline.functions.logic import (
    all_of,
    any_of,
    is_not_true,
    first_matching_label,
    is_true,
    bind_value,
)
from plumbline.functions.parsing import prevent_pushdown
from plumbline.functions.string_formats import has_format, has_match

# A keyword mapping without references, or a boolean schema: true accepts every value and false accepts none.
Schema = Mapping[str, Any] | bool

JSON_TYPES = ("null", "boolean", "object", "array", "number", "integer", "string")
UNREADABLE = "unreadable"

_VIOLATIONS_TYPE = "array<struct<path: string, keyword: string>>"
_MEMBER_KEYWORDS = {"properties", "patternProperties", "additionalProperties"}
_NAME_KEYWORDS = {"required", "dependencies", "propertyNames"}


class _JsonNode:
    """A JSON value (see :mod:`plumbline.functions.json_values`) and its path. The root's members are pre-parsed."""

    def __init__(
        self, value: Column, path: Column, members: Column | None = None
    ) -> None:
        self.value = value
        self.path = path
        self._members = members

    @property
    def members(self) -> Column:
        return as_json_object(self.value) if self._members is None else self._members

    def below(self, name: Column) -> Column:
        escaped = replace(replace(name, lit("~"), lit("~0")), lit("/"), lit("~1"))
        return concat(self.path, lit("/"), escaped)


def _has_type(place: _JsonNode, types: str | Sequence[str]) -> Column:
    types = [types] if isinstance(types, str) else list(types)
    matches_type = json_type(place.value).isin(types)
    return (
        matches_type | is_true(as_double(place.value) % 1 == 0)
        if "integer" in types
        else matches_type
    )


def _matches_enum(place: _JsonNode, options: Sequence[Any]) -> Column:
    def options_of_type(*python_types: type) -> list[Any]:
        return [option for option in options if type(option) in python_types]

    is_scalar_option = is_true(
        as_string(place.value).isin(options_of_type(str))
        | as_double(place.value).isin(
            [float(number) for number in options_of_type(int, float)]
        )
        | place.value.isin([str(boolean).lower() for boolean in options_of_type(bool)])
        | (place.value.isNull() & lit(None in options))
    )
    return any_of(
        [
            is_scalar_option,
            *(
                _matches_schema(place, _exact_match_schema(container))
                for container in options_of_type(list, dict)
            ),
        ]
    )


def _exact_match_schema(container: list | dict) -> Schema:
    """Build a schema that matches only the given array or object."""
    if isinstance(container, list):
        item_schemas = [{"const": element} for element in container]
        return {
            "type": "array",
            "items": item_schemas,
            "minItems": len(container),
            "maxItems": len(container),
        }
    property_schemas = {name: {"const": member} for name, member in container.items()}
    return {
        "type": "object",
        "properties": property_schemas,
        "required": list(container),
        "maxProperties": len(container),
    }


def _is_multiple(place: _JsonNode, step: float) -> Column:
    is_decimal_multiple = as_decimal(place.value) % as_decimal(lit(str(step))) == 0
    return coalesce(is_decimal_multiple, as_double(place.value) % float(step) == 0)


def _has_unique_elements(place: _JsonNode) -> Column:
    canonical_items = transform(as_json_array(place.value), canonical)
    return bind_value(
        canonical_items,
        lambda items: array_size(array_distinct(items)) == array_size(items),
    )


def _matches_schema(place: _JsonNode, schema: Schema) -> Column:
    return size(_find_violations(place, schema)) == 0


def _contains(place: _JsonNode, schema: Schema) -> Column:
    return exists(
        as_json_array(place.value),
        lambda element: _matches_schema(_JsonNode(element, place.path), schema),
    )


# Predicates for keywords that validate a value as a whole. Each returns null where its keyword does not apply.
_KEYWORD_VALIDATORS: dict[str, Callable[[_JsonNode, Any], Column]] = {
    "type": _has_type,
    "enum": _matches_enum,
    "const": lambda place, option: _matches_enum(place, [option]),
    "minimum": lambda place, bound: as_double(place.value) >= float(bound),
    "maximum": lambda place, bound: as_double(place.value) <= float(bound),
    "exclusiveMinimum": lambda place, bound: as_double(place.value) > float(bound),
    "exclusiveMaximum": lambda place, bound: as_double(place.value) < float(bound),
    "multipleOf": _is_multiple,
    "minLength": lambda place, bound: length(as_string(place.value)) >= bound,
    "maxLength": lambda place, bound: length(as_string(place.value)) <= bound,
    "pattern": lambda place, pattern: has_match(as_string(place.value), pattern),
    "format": lambda place, name: has_format(as_string(place.value), name),
    "minItems": lambda place, bound: array_size(as_json_array(place.value)) >= bound,
    "maxItems": lambda place, bound: array_size(as_json_array(place.value)) <= bound,
    "uniqueItems": lambda place, enabled: (
        _has_unique_elements(place) if enabled else lit(True)
    ),
    "contains": _contains,
    "minProperties": lambda place, bound: array_size(map_keys(place.members)) >= bound,
    "maxProperties": lambda place, bound: array_size(map_keys(place.members)) <= bound,
    "anyOf": lambda place, subschemas: any_of(
        _matches_schema(place, subschema) for subschema in subschemas
    ),
    "oneOf": lambda place, subschemas: sum(
        _matches_schema(place, subschema).cast("int") for subschema in subschemas
    )
    == 1,
    "not": lambda place, schema: ~_matches_schema(place, schema),
}


def _empty_violations() -> Column:
    return array().cast(_VIOLATIONS_TYPE)


def _make_violation(path: Column, keyword: str) -> Column:
    return array(struct(path.alias("path"), lit(keyword).alias("keyword")))


def _concat_violations(arrays: Iterable[Column]) -> Column:
    """Concatenate arrays of violations, treating null arrays as empty."""
    return concat(
        _empty_violations(),
        *(coalesce(violations, _empty_violations()) for violations in arrays),
    )


def _find_violations(
    place: _JsonNode, schema: Schema, parent_keyword: str = "not"
) -> Column:
    """Return the violations in a node and its descendants. A false schema is reported under ``parent_keyword``."""
    if isinstance(schema, bool):
        return (
            _empty_violations()
            if schema
            else _make_violation(place.path, parent_keyword)
        )
    return _concat_violations(_violations_by_keyword(place, schema))


def _violations_by_keyword(
    place: _JsonNode, schema: Mapping[str, Any]
) -> Iterator[Column]:
    def validate_object(members: Column) -> Column:
        parsed = _JsonNode(place.value, place.path, members)
        return _concat_violations(
            chain(_name_violations(parsed, schema), _member_violations(parsed, schema))
        )

    for keyword, operand in schema.items():
        if keyword in _KEYWORD_VALIDATORS:
            yield when(
                ~_KEYWORD_VALIDATORS[keyword](place, operand),
                _make_violation(place.path, keyword),
            )
    for subschema in schema.get("allOf", ()):
        yield _find_violations(place, subschema, "allOf")
    if "if" in schema:
        then_violations, else_violations = (
            _find_violations(place, schema.get(branch, True), branch)
            for branch in ("then", "else")
        )
        yield when(_matches_schema(place, schema["if"]), then_violations).otherwise(
            else_violations
        )
    if "items" in schema:
        yield _element_violations(place, schema)
    if schema.keys() & (_NAME_KEYWORDS | _MEMBER_KEYWORDS):
        yield bind_value(place.members, validate_object)


def _element_violations(place: _JsonNode, schema: Mapping[str, Any]) -> Column:
    """Return the violations in an array's elements.

    A list of ``items`` applies by position, with ``additionalItems`` for the rest; a single schema applies to all.
    """
    prefix_schemas, rest_keyword = (
        (schema["items"], "additionalItems")
        if isinstance(schema["items"], list)
        else ([], "items")
    )

    def validate_element(value: Column, index: Column) -> Column:
        element = _JsonNode(value, place.below(index.cast("string")))
        violations = when(
            index >= len(prefix_schemas),
            _find_violations(element, schema.get(rest_keyword, True), rest_keyword),
        )
        for position, subschema in enumerate(prefix_schemas):
            violations = violations.when(
                index == position, _find_violations(element, subschema, "items")
            )
        return violations

    return flatten(transform(as_json_array(place.value), validate_element))


def _name_violations(place: _JsonNode, schema: Mapping[str, Any]) -> Iterator[Column]:
    """Yield an object's violations of ``required``, ``dependencies`` and ``propertyNames``."""

    def validate_required(names: Sequence[str], keyword: str) -> Iterator[Column]:
        for name in names:
            yield when(
                ~map_contains_key(place.members, name),
                _make_violation(place.below(lit(name)), keyword),
            )

    def is_invalid_name(name: Column) -> Column:
        return ~_matches_schema(
            _JsonNode(encode_string_value(name), place.path), schema["propertyNames"]
        )

    yield from validate_required(schema.get("required", ()), "required")
    for name, dependency in schema.get("dependencies", {}).items():
        violations = (
            validate_required(dependency, "dependencies")
            if isinstance(dependency, list)
            else [_find_violations(place, dependency, "dependencies")]
        )
        yield when(
            map_contains_key(place.members, name), _concat_violations(violations)
        )
    if "propertyNames" in schema:
        invalid_names = F.filter(map_keys(place.members), is_invalid_name)
        yield flatten(
            transform(
                invalid_names,
                lambda name: _make_violation(place.below(name), "propertyNames"),
            )
        )


def _member_violations(place: _JsonNode, schema: Mapping[str, Any]) -> Iterator[Column]:
    """Yield the violations in an object's values. A property is additional if no declared name or pattern matches."""
    properties = schema.get("properties", {})
    patterns = schema.get("patternProperties", {})

    def validate_property(name: Column, subschema: Schema) -> Column:
        path = place.below(name)
        value = try_element_at(place.members, name)
        return bind_value(
            value,
            lambda member: _find_violations(
                _JsonNode(member, path), subschema, "properties"
            ),
        )

    def validate_matching_properties(
        name_predicate: Callable[[Column], Column], subschema: Schema, keyword: str
    ) -> Column:
        def validate_entry(entry: Column) -> Column:
            return _find_violations(
                _JsonNode(entry.value, place.below(entry.key)), subschema, keyword
            )

        matching_entries = F.filter(
            map_entries(place.members), lambda entry: name_predicate(entry.key)
        )
        return flatten(transform(matching_entries, validate_entry))

    def is_additional(name: Column) -> Column:
        return ~any_of(
            [
                name.isin(list(properties)),
                *(has_match(name, pattern) for pattern in patterns),
            ]
        )

    for name, subschema in properties.items():
        yield when(
            map_contains_key(place.members, name),
            validate_property(lit(name), subschema),
        )
    for pattern, subschema in patterns.items():
        yield validate_matching_properties(
            partial(has_match, pattern=pattern), subschema, "patternProperties"
        )
    if "additionalProperties" in schema:
        yield validate_matching_properties(
            is_additional, schema["additionalProperties"], "additionalProperties"
        )


def validate_schemas(
    records: DataFrame,
    members: Column,
    stages: Mapping[str, Sequence[tuple[Column, Schema]]],
) -> DataFrame:
    """Validate each record's ``members`` against ``stages`` in order, adding ``gate`` and ``breaches``.

    A stage is a list of (condition, schema) pairs; the first schema whose condition matches the row is used.
    ``gate`` is the stage that rejects the record, or null, and ``breaches`` holds its sorted, distinct violations
    as paths and keywords. Null ``members`` indicates a malformed record, which the first stage rejects.
    """
    parsed = col("_members")
    violations_by_stage = {
        stage: col(f"_breaches_{index}") for index, stage in enumerate(stages)
    }
    root = _JsonNode(lit("{"), lit(""), parsed)
    df = records.withColumn("_members", prevent_pushdown(members))
    preconditions = [parsed.isNotNull()]
    for index, (stage, schemas) in enumerate(stages.items()):
        violations = when(parsed.isNull(), _make_violation(root.path, UNREADABLE)).when(
            is_not_true(all_of(preconditions)), _empty_violations()
        )
        for condition, schema in schemas:
            violations = violations.when(condition, _find_violations(root, schema))
        df = df.withColumn(
            f"_breaches_{index}",
            prevent_pushdown(violations.otherwise(_empty_violations())),
        )
        preconditions.append(size(violations_by_stage[stage]) == 0)
    failed_stage = first_matching_label(
        {
            stage: size(violations) > 0
            for stage, violations in violations_by_stage.items()
        }
    )
    result_cols = {
        "gate": failed_stage,
        "breaches": sort_array(array_distinct(concat(*violations_by_stage.values()))),
    }
    return df.withColumns(result_cols).drop(parsed, *violations_by_stage.values())
