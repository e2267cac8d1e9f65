"""Extract values from message text using strict JSON parsing or substring search."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    size,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tapeworks.functions.logic import any_of, let
from tapeworks.functions.numbers import ColumnOrName, as_column

_SENTINEL_FIELD = "_tapeworks_seal"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "timeZone": "UTC",
}


def parse_strict_json(text: ColumnOrName, schema: StructType) -> Column:
    """Parse text as exactly one strict JSON object matching the schema, or return null.

    Unknown keys are ignored and missing keys are null. ``from_json`` alone stops at the end of the
    first object and ignores trailing content. To detect that, the text is wrapped in a two-element
    array whose second element, a sentinel containing the text's hash, must parse unchanged.
    """
    text = as_column(text)
    text_hash = xxhash64(text)
    wrapped = concat(
        lit('{"items":['),
        text,
        lit(f',{{"{_SENTINEL_FIELD}":'),
        text_hash.cast("string"),
        lit("}]}"),
    )
    item_schema = StructType([*schema.fields, StructField(_SENTINEL_FIELD, LongType())])
    wrapper_schema = (
        StructType().add("items", ArrayType(item_schema)).add("corrupt", StringType())
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_well_formed = parsed["corrupt"].isNull() & (size(items) == 2)
        return when(
            is_well_formed & (get(items, 1)[_SENTINEL_FIELD] == text_hash),
            items[0].dropFields(_SENTINEL_FIELD),
        )

    # Skip obviously truncated text, since each failed parse incurs the cost of a Java exception.
    has_valid_suffix = any_of(text.endswith(suffix) for suffix in "} \t\r\n")
    return when(
        has_valid_suffix,
        let(from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap),
    )


def _extract_quoted_value(raw: ColumnOrName, key: str) -> Column:
    """Return the text between the first ``"key":"`` and the next quote, or null if either is absent."""
    with_quote = regexp_extract(raw, f'"{key}":"([^"]*")', 1)
    return when(with_quote != "", substring_index(with_quote, '"', 1))


def price_text(raw: ColumnOrName) -> Column:
    """Extract the price from a compact message as a string, using substring search."""
    return _extract_quoted_value(raw, "p")


def extract_quantity_text(raw: ColumnOrName) -> Column:
    """Extract the quantity from a compact message as a string, using substring search."""
    return _extract_quoted_value(raw, "q")


def parse_plain_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double, or return null."""
    return regexp_extract(text, r"\A-?[0-9]+(\.[0-9]+)?\z", 0).try_cast("double")
