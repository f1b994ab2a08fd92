"""Parse JSON of unknown schema, one nesting level at a time.

An *encoded value* is a string whose first character identifies its type: a marker for a string, ``{`` or ``[`` for
a container, ``t`` or ``f`` for a boolean, and anything else for a number. JSON null maps to SQL null.

Spark's variant type is not used because it rejects duplicate keys unless a session-wide setting allows them, and
it does not preserve key order, which is needed to resolve collisions after case folding.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    create_map,
    element_at,
    flatten,
    from_json,
    greatest,
    length,
    lit,
    lower,
    map_entries,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from plumbline.functions.logic import ColumnOrName, first_matching_label, bind_value
from plumbline.functions.parsing import STRICT_JSON_OPTIONS, parse_strict_json
from plumbline.functions.records import build_map_keep_last

_STRING_MARKER = "'"
_MEMBERS_SCHEMA = "map<string, string>"

NODES_SCHEMA = "array<struct<path: string, value: string>>"

# Number of integer and fractional digits available when parsing a number as an exact decimal.
WHOLE_DIGITS, DECIMALS = 20, 18

# From the end of the previous match: capture through the opening quote of the next non-key string, then its remainder.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}\s*+:)*+")({_STRING_TAIL_PATTERN})'
)


def mark_strings(json_text: ColumnOrName) -> Column:
    """Prefix JSON string values with the type marker. This does not affect whether the JSON is valid."""
    return regexp_replace(json_text, _NEXT_STRING_PATTERN, f"$1{_STRING_MARKER}$2")


def parse_json_object(json_text: ColumnOrName, fold_case: bool = False) -> Column:
    """Parse exactly one valid JSON object into a map of encoded values; return null for any other input.

    ``fold_case`` lowercases top-level keys and string values. For duplicate keys, the last value is kept.
    """
    return bind_value(
        parse_strict_json(mark_strings(json_text), _MEMBERS_SCHEMA),
        _folded if fold_case else _deduplicate_members,
    )


def _deduplicate_members(parsed: Column) -> Column:
    return build_map_keep_last(map_keys(parsed), map_values(parsed))


def _folded(parsed: Column) -> Column:
    def lowercase_if_string(value: Column) -> Column:
        return when(value.startswith(_STRING_MARKER), lower(value)).otherwise(value)

    keys = transform(map_keys(parsed), lambda key: lower(key))
    return build_map_keep_last(keys, transform(map_values(parsed), lowercase_if_string))


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, string, object, array, boolean or number."""
    conditions = {
        "null": value.isNull(),
        "string": value.startswith(_STRING_MARKER),
        "object": value.startswith("{"),
        "array": value.startswith("["),
        "boolean": value.isin("true", "false"),
    }
    return first_matching_label(conditions, "number")


def nesting_depth(members: Column) -> Column:
    """Return the maximum nesting depth of arrays and objects among an object's members."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["depth"] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return struct(
            depth.alias("depth"), greatest(depth, acc["deepest"]).alias("deepest")
        )

    containers = F.filter(
        map_values(members), lambda value: value.startswith("{") | value.startswith("[")
    )
    brackets = regexp_replace(
        concat_ws("", containers), rf'(?:"{_STRING_TAIL_PATTERN}|[^"\[\]{{}}]++)++', ""
    )
    initial_state = struct(lit(0).alias("depth"), lit(0).alias("deepest"))
    return aggregate(
        regexp_extract_all(brackets, lit("."), 0), initial_state, update_depth
    )["deepest"]


def as_json_object(value: Column) -> Column:
    """Decode an object as a map of encoded values, keeping the last value per key; null for other types."""
    return when(
        value.startswith("{"),
        bind_value(
            from_json(value, _MEMBERS_SCHEMA, STRICT_JSON_OPTIONS), _deduplicate_members
        ),
    )


def as_json_array(value: Column) -> Column:
    """Decode a JSON array as an array of encoded values; null for other types."""
    return when(
        value.startswith("["), from_json(value, "array<string>", STRICT_JSON_OPTIONS)
    )


def as_string(value: Column) -> Column:
    """Decode a string by removing its type marker; null for other types."""
    return when(
        value.startswith(_STRING_MARKER), substr(value, lit(len(_STRING_MARKER) + 1))
    )


def as_double(value: Column) -> Column:
    """Decode a number as a double; null for other types, including quoted numbers."""
    return when(json_type(value) == "number", value.cast("double"))


def as_decimal(value: Column) -> Column:
    """Decode a number as a decimal; null if it exceeds the precision or scale, and for other types."""
    decimal = value.try_cast(f"decimal({WHOLE_DIGITS + DECIMALS}, {DECIMALS})")
    magnitude = F.abs(as_double(value))
    checked_decimal = when(decimal.cast("double") == as_double(value), decimal)
    return when(magnitude == 0, 0).when(
        magnitude.between(10.0**-DECIMALS, 10.0**WHOLE_DIGITS), checked_decimal
    )


def encode_string_value(text: Column) -> Column:
    """Encode a string by prefixing it with the type marker."""
    return concat(lit(_STRING_MARKER), text)


def make_node(path: Column, value: Column) -> Column:
    """Build a struct matching the element type of :data:`NODES_SCHEMA`."""
    return struct(path.alias("path"), value.alias("value"))


def expand_descendants(
    nodes: Column, depth: Column, expand_level: Callable[[Column], Column]
) -> Column:
    """Return ``nodes`` and ``depth`` levels of descendants; ``expand_level`` maps each level to the next.

    Spark copies all levels at every step, so keep ``depth`` as small as possible.
    """

    def append_level(levels: Column, _: Column) -> Column:
        return concat(levels, array(expand_level(element_at(levels, -1))))

    return flatten(
        aggregate(
            array_repeat(lit(0), depth),
            array(nodes).cast(f"array<{NODES_SCHEMA}>"),
            append_level,
        )
    )


def canonical(value: Column) -> Column:
    """Return a canonical string for deep equality checks, ignoring key order and number formatting."""

    def get_children(parent: Column) -> Column:
        def make_child(key: Column, child_value: Column) -> Column:
            return make_node(
                concat_ws("/", parent.path, length(key).cast("string"), key),
                child_value,
            )

        members = transform(
            map_entries(as_json_object(parent.value)),
            lambda entry: make_child(entry.key, entry.value),
        )
        elements = transform(
            as_json_array(parent.value),
            lambda element, index: make_child(index.cast("string"), element),
        )
        return coalesce(members, elements, array().cast(NODES_SCHEMA))

    def normalize_node(node: Column) -> Column:
        # Adding zero normalizes -0.0, and the decimal distinguishes long ids that round to the same double.
        number_forms = (as_double(node.value) + 0.0).cast("string"), as_decimal(
            node.value
        ).cast("string")
        kind = json_type(node.value)
        normalized = when(kind == "number", concat_ws(" ", *number_forms)).when(
            kind.isin("object", "array"), kind
        )
        return make_node(node.path, normalized.otherwise(node.value))

    root_level = array(make_node(lit(""), value))
    depth = nesting_depth(create_map(lit(""), value))
    nodes = expand_descendants(
        root_level, depth, lambda level: flatten(transform(level, get_children))
    )
    return to_json(sort_array(transform(nodes, normalize_node)))
