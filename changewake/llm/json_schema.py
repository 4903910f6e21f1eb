"""Validate JSON values against a JSON Schema using column expressions on Spark's variant type."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns that match the start of each type's canonical JSON text.
_TYPE_PREFIX_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
}
_VALIDATION_KEYWORDS = set(
    """type enum const minimum maximum minLength maxLength pattern minItems maxItems items required
    properties additionalProperties""".split()
)
_ANNOTATION_KEYWORDS = set("$schema title description default examples format".split())


def find_schema_violations(
    value: Column, schema: Mapping[str, Any], path: str = "$"
) -> Column:
    """Return an array with a `path: keyword` entry for each rule the variant `value` violates.

    A missing value has no violations. Raises `ValueError` if `schema` uses an unsupported keyword.
    """
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    number = _cast_if_type(value, "number", "double")
    text = _cast_if_type(value, "string", "string")
    items = _cast_if_type(value, "array", "array<variant>")
    fields = _cast_if_type(value, "object", "map<string, variant>")
    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)
    extra_values = F.map_values(
        F.map_filter(fields, lambda key, _: ~key.isin(list(properties)))
    )

    validators = {
        "type": lambda types: _has_type(
            value, [types] if isinstance(types, str) else types
        ),
        "enum": lambda choices: _is_one_of(value, choices),
        "const": lambda expected: _is_one_of(value, [expected]),
        "minimum": lambda minimum: number >= minimum,
        "maximum": lambda maximum: number <= maximum,
        "minLength": lambda min_length: F.length(text) >= min_length,
        "maxLength": lambda max_length: F.length(text) <= max_length,
        "pattern": text.rlike,
        "minItems": lambda min_items: F.array_size(items) >= min_items,
        "maxItems": lambda max_items: F.array_size(items) <= max_items,
        "additionalProperties": lambda rule: (F.array_size(extra_values) == 0)
        | F.lit(rule is not False),
    }
    checks = {
        f"{path}: {key}": validators[key](schema[key])
        for key in validators
        if key in schema
    }
    for key in schema.get("required", []):
        checks[f"{path}.{key}: required"] = F.map_contains_key(fields, key)
    error_labels = [
        F.when(~condition, F.lit(label)) for label, condition in checks.items()
    ]

    errors = [F.array(*error_labels).cast("array<string>")]
    for key, subschema in properties.items():
        errors.append(
            find_schema_violations(
                F.try_element_at(fields, F.lit(key)), subschema, f"{path}.{key}"
            )
        )
    if "items" in schema:
        errors.append(_find_element_violations(items, schema["items"], f"{path}[]"))
    if isinstance(additional_schema, Mapping):
        errors.append(
            _find_element_violations(extra_values, additional_schema, f"{path}.*")
        )
    return F.array_distinct(
        F.array_compact(F.flatten(F.array_compact(F.array(*errors))))
    )


def _find_element_violations(
    values: Column, schema: Mapping[str, Any], path: str
) -> Column:
    return F.flatten(
        F.transform(values, lambda value: find_schema_violations(value, schema, path))
    )


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    """Cast `value` to `spark_type` if it has the given JSON type; otherwise return null."""
    return F.when(
        F.to_json(value).rlike(_TYPE_PREFIX_PATTERNS[json_type]),
        value.try_cast(spark_type),
    )


def _has_type(value: Column, json_types: list[str]) -> Column:
    matches, text = F.lit(False), F.to_json(value)
    for json_type in json_types:
        if json_type == "integer":
            matches |= text.rlike(_TYPE_PREFIX_PATTERNS["number"]) & (
                value.try_cast("double") % 1 == 0
            )
        else:
            matches |= text.rlike(_TYPE_PREFIX_PATTERNS[json_type])
    return matches


def _is_one_of(value: Column, choices: list) -> Column:
    canonical_choices = [
        F.to_json(F.parse_json(F.lit(json.dumps(choice)))) for choice in choices
    ]
    return F.to_json(value).isin(canonical_choices)
