"""JSON Schema validation using column expressions over Spark's variant type."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    schema_of_variant,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

# Regex patterns matching the Spark type names for each JSON type.
_SPARK_TYPES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "integer": r"BIGINT|DECIMAL\(\d+,0\)",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_NESTING_KEYWORDS = {"properties", "required", "additionalProperties", "items"}


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's schema violations as an array of messages like ``$.city: required``.

    Supports type, enum, minimum, maximum, minLength, maxLength, pattern, minItems, maxItems,
    items, properties, required and additionalProperties (boolean only). Any other constraint
    raises ``ValueError`` rather than being silently skipped. A missing value has no violations.
    """
    variant_type = schema_of_variant(value)

    def cast_if_type(json_type: str, spark_type: str) -> Column:
        type_matches = variant_type.rlike(f"^(?:{_SPARK_TYPES[json_type]})")
        return when(type_matches, try_variant_get(value, "$", spark_type))

    def has_type(json_types: str | list[str]) -> Column:
        type_names = [json_types] if isinstance(json_types, str) else json_types
        return variant_type.rlike(
            f"^(?:{'|'.join(_SPARK_TYPES[name] for name in type_names)})"
        )

    validators = {
        "type": has_type,
        "enum": lambda options: to_json(value).isin(
            [_to_canonical_json(option) for option in options]
        ),
        "minimum": lambda bound: cast_if_type("number", "double") >= bound,
        "maximum": lambda bound: cast_if_type("number", "double") <= bound,
        "minLength": lambda bound: length(cast_if_type("string", "string")) >= bound,
        "maxLength": lambda bound: length(cast_if_type("string", "string")) <= bound,
        "pattern": lambda pattern: cast_if_type("string", "string").rlike(pattern),
        "minItems": lambda bound: array_size(cast_if_type("array", "array<variant>"))
        >= bound,
        "maxItems": lambda bound: array_size(cast_if_type("array", "array<variant>"))
        <= bound,
    }
    unsupported = (
        schema.keys() - validators.keys() - _ANNOTATION_KEYWORDS - _NESTING_KEYWORDS
    )
    if unsupported or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(
            f"{path}: cannot check {sorted(unsupported) or 'additionalProperties'}"
        )

    fields = cast_if_type("object", "map<string, variant>")
    properties = schema.get("properties", {})
    violations = {
        f"{path}: {name}": ~validators[name](schema[name])
        for name in validators
        if name in schema
    }
    for name in schema.get("required", []):
        violations[f"{path}.{name}: required"] = ~map_contains_key(fields, name)
    if not schema.get("additionalProperties", True):
        has_unknown_fields = exists(
            map_keys(fields), lambda name: ~name.isin(list(properties))
        )
        violations[f"{path}: additionalProperties"] = has_unknown_fields

    nested_violations = [
        find_schema_violations(
            try_element_at(fields, lit(name)), subschema, f"{path}.{name}"
        )
        for name, subschema in properties.items()
    ]
    if "items" in schema:
        items = coalesce(cast_if_type("array", "array<variant>"), array())
        item_violations = transform(
            items,
            lambda item: find_schema_violations(item, schema["items"], f"{path}[]"),
        )
        nested_violations.append(array_distinct(flatten(item_violations)))
    return concat(true_condition_names(violations), *nested_violations)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the conditions that evaluate to true, in mapping order."""
    names = array(*(when(condition, name) for name, condition in conditions.items()))
    return F.filter(names.cast("array<string>"), lambda name: name.isNotNull())


def _to_canonical_json(constant: object) -> Column:
    return to_json(parse_json(lit(json.dumps(constant))))
