"""JSON Schema validation as column expressions over Spark's variant type."""

import json
import operator
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sqlinlay.functions.text import let

_ANNOTATION_KEYWORDS = {
    "$schema",
    "default",
    "description",
    "examples",
    "format",
    "title",
}
_STRUCTURAL_KEYWORDS = {
    "additionalProperties",
    "enum",
    "items",
    "pattern",
    "properties",
    "required",
    "type",
}

# Maps each limit keyword to the JSON type it applies to and the comparison that flags a violation.
_LIMIT_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Validate a variant against ``schema``, returning violations as ``"<path> <keyword>"``.

    Unsupported keywords raise ``ValueError`` instead of silently passing validation.
    """
    if (
        unsupported := schema.keys()
        - _ANNOTATION_KEYWORDS
        - _STRUCTURAL_KEYWORDS
        - _LIMIT_KEYWORDS.keys()
    ):
        raise ValueError(
            f"unsupported JSON Schema keywords at {path}: {sorted(unsupported)}"
        )

    def collect_violations(value: Column) -> Column:
        messages = (
            F.when(is_violated, F.lit(f"{path} {keyword}"))
            for keyword, is_violated in _keyword_checks(value, schema)
        )
        direct_violations = F.array(*messages).cast("array<string>")
        violation_arrays = F.array_compact(
            F.array(direct_violations, *_nested_violations(value, schema, path))
        )
        return F.array_distinct(F.array_compact(F.flatten(violation_arrays)))

    return let(value, collect_violations)


def _keyword_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield "type", ~F.array_contains(
            F.array(*(_has_json_type(value, name) for name in types)), True
        )
    if "enum" in schema:
        allowed = (
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        )
        yield "enum", ~F.to_json(value).isin(*allowed)
    if "pattern" in schema:
        yield "pattern", _has_json_type(value, "string") & ~value.try_cast(
            "string"
        ).rlike(schema["pattern"])
    measures = {
        "number": value.try_cast("double"),
        "string": F.length(value.try_cast("string")),
        "array": F.array_size(_as_array(value)),
    }
    for keyword, (name, violates) in _LIMIT_KEYWORDS.items():
        if keyword in schema:
            yield keyword, _has_json_type(value, name) & violates(
                measures[name], schema[keyword]
            )
    for name in schema.get("required", ()):
        yield f"required {name}", ~F.map_contains_key(_as_map(value), name)
    if schema.get("additionalProperties") is False:
        yield "additionalProperties", F.size(_additional_properties(value, schema)) > 0


def _nested_violations(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    def validate_elements(values: Column, subschema: Mapping, suffix: str) -> Column:
        return F.flatten(
            F.transform(
                values,
                lambda element: find_violations(element, subschema, path + suffix),
            )
        )

    for name, subschema in schema.get("properties", {}).items():
        violations = find_violations(
            F.try_element_at(_as_map(value), F.lit(name)), subschema, f"{path}.{name}"
        )
        yield F.when(F.map_contains_key(_as_map(value), name), violations)
    if isinstance(additional_schema := schema.get("additionalProperties"), Mapping):
        yield validate_elements(
            F.map_values(_additional_properties(value, schema)), additional_schema, ".*"
        )
    if "items" in schema:
        yield validate_elements(_as_array(value), schema["items"], "[*]")


def _has_json_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _has_json_type(value, "number") & (
            value.try_cast("double") % 1
        ).eqNullSafe(0)
    return F.substring(F.to_json(value), 1, 1).isin(*_FIRST_CHARS_BY_TYPE[type_name])


def _as_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _as_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _additional_properties(value: Column, schema: Mapping) -> Column:
    declared_names = F.lit(list(schema.get("properties", {}))).cast("array<string>")
    return F.map_filter(
        _as_map(value), lambda name, _: ~F.array_contains(declared_names, name)
    )
