"""Load JSON Schema (draft 7) files into plain rule trees with all references resolved.

Silently skipping a rule would let invalid records pass validation, so any rule that
:mod:`plumbline.operators.json_schema` does not support is rejected here, before any data is read.
"""

import json
import posixpath
from collections.abc import Callable
from functools import cache, partial
from typing import Any
from urllib.parse import unquote

from plumbline.functions.json_values import DECIMALS, WHOLE_DIGITS
from plumbline.functions.string_formats import FORMATS
from plumbline.operators.json_schema import JSON_TYPES, Schema

_DEFINITION_KEYWORDS = {"$defs", "definitions"}
_ANNOTATION_KEYWORDS = {
    *_DEFINITION_KEYWORDS,
    "$comment",
    "default",
    "description",
    "examples",
    "readOnly",
    "title",
    "writeOnly",
}
_FILE_ANNOTATION_KEYWORDS = {"$id", "$schema"}

_SINGLE_SCHEMA_KEYWORDS = {
    "additionalItems",
    "additionalProperties",
    "contains",
    "else",
    "if",
    "not",
    "propertyNames",
    "then",
}
_SCHEMA_LIST_KEYWORDS = {"allOf", "anyOf", "items", "oneOf"}
_SCHEMA_MAP_KEYWORDS = {"patternProperties", "properties"}


class SchemaError(ValueError):
    """A schema has a reference that leads nowhere, or a rule that cannot be checked."""


def _is_list_of(predicate: Callable[[Any], bool]) -> Callable[[Any], bool]:
    return lambda operand: isinstance(operand, list) and all(map(predicate, operand))


def _is_of_type(*types: type) -> Callable[[Any], bool]:
    return lambda operand: type(operand) in types


def _is_valid_multiple_of(operand: Any) -> bool:
    return (
        type(operand) in (int, float)
        and 0 < operand < 10**WHOLE_DIGITS
        and round(operand, DECIMALS) == operand
    )


_is_string_list = _is_list_of(_is_of_type(str))

# The remaining supported keywords, each mapped to a validator for its operand.
_OPERAND_VALIDATORS = {
    "type": lambda operand: operand in JSON_TYPES
    or (operand and _is_list_of(JSON_TYPES.__contains__)(operand)),
    "enum": _is_of_type(list),
    "const": lambda operand: True,
    "multipleOf": _is_valid_multiple_of,
    "pattern": _is_of_type(str),
    "format": lambda operand: isinstance(operand, str) and operand in FORMATS,
    "uniqueItems": _is_of_type(bool),
    "required": _is_string_list,
    **dict.fromkeys(
        ["minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum"],
        _is_of_type(int, float),
    ),
    **dict.fromkeys(
        [
            "minLength",
            "maxLength",
            "minItems",
            "maxItems",
            "minProperties",
            "maxProperties",
        ],
        _is_of_type(int),
    ),
}


class SchemaFiles:
    """Schema loader. ``read_file`` takes a relative path and returns the file contents, or None if it is missing.

    A reference is a path relative to the current file, a JSON pointer, or both: ``common.json#/definitions/zip``.
    ``is_valid_regex`` checks whether a regular expression is supported.
    """

    def __init__(
        self,
        read_file: Callable[[str], str | None],
        is_valid_regex: Callable[[str], bool] = lambda _: True,
    ) -> None:
        self._read = cache(read_file)
        self._is_pattern = is_valid_regex

    def has(self, name: str) -> bool:
        """Return whether the schema file exists."""
        return self._read(name) is not None

    def load(self, name: str) -> Schema:
        """Load a schema file, stripping annotations and inlining references."""
        return self._follow(name, "", ())

    def _follow(self, file: str, pointer: str, trail: tuple[str, ...]) -> Schema:
        ref = f"{file}#{pointer}"
        if ref in trail:
            raise SchemaError(
                f"{ref} refers to itself, and only schemas of finite depth can be checked"
            )
        if not self.has(file) or pointer[:1] not in ("", "/"):
            raise SchemaError(f"cannot resolve {ref}")
        try:
            node = json.loads(self._read(file))
        except json.JSONDecodeError as error:
            raise SchemaError(f"{file} is not JSON: {error}") from None
        try:
            for token in pointer.split("/")[1:]:
                node = node[
                    (
                        int(token)
                        if isinstance(node, list)
                        else token.replace("~1", "/").replace("~0", "~")
                    )
                ]
        except (LookupError, TypeError, ValueError):
            raise SchemaError(f"cannot resolve {ref}") from None
        if not pointer and isinstance(node, dict):
            node = {
                keyword: operand
                for keyword, operand in node.items()
                if keyword not in _FILE_ANNOTATION_KEYWORDS
            }
        return self._resolved(node, file, (*trail, ref))

    def _resolved(self, node: Any, file: str, trail: tuple[str, ...]) -> Schema:
        if isinstance(node, bool):
            return node
        if not isinstance(node, dict):
            raise SchemaError(f"{trail[-1]} holds {node!r} where a schema must be")
        rules = {
            keyword: operand
            for keyword, operand in node.items()
            if keyword not in _ANNOTATION_KEYWORDS
        }
        if set(rules) == {"$ref"}:
            ref_path, _, pointer = map(unquote, rules["$ref"].partition("#"))
            target_file = (
                posixpath.normpath(posixpath.join(posixpath.dirname(file), ref_path))
                if ref_path
                else file
            )
            return self._follow(target_file, pointer, trail)
        return {
            keyword: self._operand(keyword, operand, file, trail)
            for keyword, operand in rules.items()
        }

    def _operand(
        self, keyword: str, operand: Any, file: str, trail: tuple[str, ...]
    ) -> Any:
        """Validate a keyword's operand and return it with any subschemas resolved."""
        resolve = partial(self._resolved, file=file, trail=trail)
        if not all(map(self._is_pattern, _extract_patterns(keyword, operand))):
            raise SchemaError(
                f"{trail[-1]} has a pattern that cannot be checked: {keyword} {operand!r}"
            )
        if keyword in _SCHEMA_LIST_KEYWORDS and isinstance(operand, list) and operand:
            return list(map(resolve, operand))
        if keyword in _SINGLE_SCHEMA_KEYWORDS or keyword == "items":
            return resolve(operand)
        if keyword in _SCHEMA_MAP_KEYWORDS and isinstance(operand, dict):
            return {name: resolve(subschema) for name, subschema in operand.items()}
        if keyword == "dependencies" and isinstance(operand, dict):
            return {
                name: deps if _is_string_list(deps) else resolve(deps)
                for name, deps in operand.items()
            }
        if keyword in _OPERAND_VALIDATORS and _OPERAND_VALIDATORS[keyword](operand):
            return operand
        raise SchemaError(
            f"{trail[-1]} has a rule that cannot be checked: {keyword} {operand!r}"
        )


def _extract_patterns(keyword: str, operand: Any) -> list[str]:
    if keyword == "pattern" and isinstance(operand, str):
        return [operand]
    return (
        list(operand)
        if keyword == "patternProperties" and isinstance(operand, dict)
        else []
    )
