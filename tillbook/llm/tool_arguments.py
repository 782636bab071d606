"""Parsing, schema validation and canonical serialisation of tool call arguments."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

RESULT_KEY = "$result"

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each JSON Schema constraint to the type it applies to and a (value, limit) predicate.
_CONSTRAINTS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def check_schema(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` for unsupported keywords, which ``violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _CONSTRAINTS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATIONS
    ):
        raise ValueError(f"Unsupported JSON Schema keywords: {sorted(unsupported)}")
    nested = [schema[key] for key in ("items", "additionalProperties") if key in schema]
    for subschema in (
        *nested,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        check_schema(subschema)


def parse(text: str) -> Any:
    """Parse JSON strictly, raising ``ValueError`` on duplicate keys or non-finite numbers."""
    return json.loads(
        text,
        parse_float=_parse_number,
        parse_constant=_parse_number,
        object_pairs_hook=_build_object,
    )


def canonical(value: Any) -> str:
    """Serialise a parsed value as canonical JSON: sorted keys, no spaces, minimal escapes, 1.0 as 1."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return text.encode(errors="backslashreplace").decode()


def find_result_references(value: Any) -> Iterator[str]:
    """Yield the call ids referenced in ``value`` by placeholders like ``{"$result": "call_1"}``."""
    if _is_placeholder(value):
        yield value[RESULT_KEY]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from find_result_references(child)


def violations(value: Any, schema: Mapping | bool, path: str = "$") -> Iterator[str]:
    """Validate ``value`` against ``schema``, yielding ``path: keyword`` for each violation.

    A placeholder for another call's result is valid wherever a value is allowed, since the result
    is not yet known.
    """
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or _is_placeholder(value):
        return
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[json_type]
        for json_type in ([types] if type(types) is str else types)
    ):
        yield f"{path}: type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}: enum"
    if all(any(violations(value, option)) for option in schema.get("anyOf", [True])):
        yield f"{path}: anyOf"
    for keyword, (json_type, predicate) in _CONSTRAINTS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[json_type]
            and not predicate(value, schema[keyword])
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from violations(item, schema.get("items", True), f"{path}[{index}]")
    if isinstance(value, dict):
        for key in sorted(set(schema.get("required", ())) - value.keys()):
            yield f"{path}.{key}: required"
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from violations(
                value[key], subschema, f"{path}.{canonical(key)[1:-1]}"
            )


def _is_placeholder(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_KEY), str)
    )


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a JSON number")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


def _build_object(pairs: list[tuple[str, Any]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("A key is repeated")
    return members
