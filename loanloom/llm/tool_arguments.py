"""Parse tool call arguments, validate them against a JSON Schema and serialise them."""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterator, Mapping
from typing import Any

# An argument ``{"$ref": "<call id>"}`` references the result of another call.
REFERENCE_KEY = "$ref"

_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}
# Schema keyword -> (applicable type, function that measures the value, comparison with the bound).
_BOUNDS = {
    "minimum": ("number", operator.pos, operator.ge),
    "maximum": ("number", operator.pos, operator.le),
    "minLength": ("string", len, operator.ge),
    "maxLength": ("string", len, operator.le),
    "minItems": ("array", len, operator.ge),
    "maxItems": ("array", len, operator.le),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def _parse_number(digits: str) -> int | float:
    if not math.isfinite(value := float(digits)):
        raise ValueError(f"{digits} is not a finite number")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


_JSON_DECODER = json.JSONDecoder(
    parse_float=_parse_number, parse_constant=_parse_number
)
_JSON_ENCODER = json.JSONEncoder(
    sort_keys=True, separators=(",", ":"), ensure_ascii=False
)


def canonical_json(value: Any) -> str:
    """Serialise to canonical JSON: keys in code-point order, no spaces and minimal escaping."""
    return _JSON_ENCODER.encode(value)


def parse(text: str | None) -> Any:
    """Parse strict JSON, reading whole numbers as integers. Raise ``ValueError`` if invalid."""
    try:
        value = _JSON_DECODER.decode(text or "")
        canonical_json(value).encode()
        list(find_references(value))
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    return value


def find_references(value: Any) -> Iterator[str]:
    """Yield the ids of the calls whose results ``value`` references."""
    if _is_reference(value):
        yield value[REFERENCE_KEY]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from find_references(child)


def require_supported_schema(schema: Mapping | bool) -> None:
    """Reject a JSON Schema with keywords that ``violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := set(schema)
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
        - set(_BOUNDS)
    ):
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (*subschemas, *schema.get("properties", {}).values()):
        require_supported_schema(subschema)


def violations(value: Any, schema: Mapping | bool, path: str = "$") -> Iterator[str]:
    """Yield ``<path> <keyword>`` for each schema violation. References match any type."""
    if schema is False:
        yield f"{path} unexpected"
    if isinstance(schema, bool) or _is_reference(value):
        return
    schema_type = schema.get("type", list(_TYPES))
    allowed_types = [schema_type] if isinstance(schema_type, str) else schema_type
    if not any(type(value) in _TYPES[json_type] for json_type in allowed_types):
        yield f"{path} type"
    if "enum" in schema and canonical_json(value) not in map(
        canonical_json, schema["enum"]
    ):
        yield f"{path} enum"
    for keyword, (json_type, measure, compare) in _BOUNDS.items():
        if keyword in schema and type(value) in _TYPES[json_type]:
            if not compare(measure(value), schema[keyword]):
                yield f"{path} {keyword}"
    if isinstance(value, dict):
        yield from (
            f"{path}.{name} required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from violations(value[name], subschema, f"{path}.{name}")
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from violations(item, schema.get("items", True), f"{path}[{index}]")


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE_KEY), str)
    )
