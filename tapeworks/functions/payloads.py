"""Provider payload schemas and validation for each feed type.

Every payload is an envelope ``{"channel", "type", "data": [element, ...]}``. The feed type
determines the element schema, and all of its fields are required. Trades may also arrive in a
compact format without an envelope.

The expressions read the ``raw`` column. Building them takes hundreds of JVM calls, so they are
cached.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    flatten,
    from_json,
    lit,
    map_keys,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tapeworks.functions.logic import has_null, let
from tapeworks.functions.text import (
    parse_plain_decimal,
    price_text,
    extract_quantity_text,
    parse_strict_json,
)

_TEXT, _NUMBER = StringType(), DoubleType()


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _element_schema(**fields: DataType) -> StructType:
    return _struct_type(symbol=_TEXT, timestamp=_TEXT, **fields)


def _envelope_schema(element_type: DataType) -> StructType:
    return _struct_type(channel=_TEXT, type=_TEXT, data=ArrayType(element_type))


# Data element schemas, using the wire-format field names.
_LEVELS_SCHEMA = ArrayType(_struct_type(price=_NUMBER, qty=_NUMBER))
_ORDERS_SCHEMA = ArrayType(
    _struct_type(
        order_id=_TEXT, limit_price=_NUMBER, order_qty=_NUMBER, timestamp=_TEXT
    )
)
_ELEMENT_SCHEMAS = {
    "trades": _element_schema(price=_NUMBER, qty=_NUMBER),
    "book": _element_schema(
        bids=_LEVELS_SCHEMA, asks=_LEVELS_SCHEMA, checksum=LongType()
    ),
    "candles": _element_schema(
        open=_NUMBER, high=_NUMBER, low=_NUMBER, close=_NUMBER, volume=_NUMBER
    ),
    "orders": _element_schema(
        bids=_ORDERS_SCHEMA, asks=_ORDERS_SCHEMA, checksum=LongType()
    ),
    "ticks": _element_schema(
        ask=_NUMBER,
        ask_qty=_NUMBER,
        bid=_NUMBER,
        bid_qty=_NUMBER,
        change=_NUMBER,
        change_pct=_NUMBER,
        high=_NUMBER,
        last=_NUMBER,
        low=_NUMBER,
        volume=_NUMBER,
        vwap=_NUMBER,
    ),
}
# Misspelled field names seen in provider payloads, mapped to their canonical names.
_MISSPELLED_FIELDS = {"ticks": {"bid_qyt": "bid_qty"}}


def wire_schema(feed_type: str) -> StructType:
    """Return the feed type's data element schema, including known misspelled fields."""
    element_schema = _ELEMENT_SCHEMAS[feed_type]
    misspelled_fields = [
        StructField(misspelled, element_schema[canonical].dataType)
        for misspelled, canonical in _MISSPELLED_FIELDS.get(feed_type, {}).items()
    ]
    return StructType([*element_schema.fields, *misspelled_fields])


def _parse_envelope(feed_type: str) -> Column:
    """Parse the envelope and normalize misspelled field names. Return null if it is malformed."""
    parsed = parse_strict_json("raw", _envelope_schema(wire_schema(feed_type)))
    if feed_type not in _MISSPELLED_FIELDS:
        return parsed

    def normalize_fields(element: Column) -> Column:
        normalized = element
        for misspelled, canonical in _MISSPELLED_FIELDS[feed_type].items():
            value = coalesce(element[canonical], element[misspelled])
            normalized = normalized.withField(canonical, value).dropFields(misspelled)
        return normalized

    return let(
        parsed, lambda x: x.withField("data", transform(x["data"], normalize_fields))
    )


@cache
def check_envelope(feed_type: str) -> Column:
    """Parse and validate a payload, returning ``struct(reason, msg_type, data)``.

    For a valid envelope, ``reason`` is null and the other two fields are populated. Otherwise they
    are null and ``reason`` is ``malformed``, ``no_data`` or ``missing_field``. One invalid element
    rejects the whole payload.
    """

    def validate(envelope: Column) -> Column:
        def build_result(reason: str | None) -> Column:
            return struct(
                lit(reason).cast("string").alias("reason"),
                (lit(None) if reason else envelope["type"]).alias("msg_type"),
                (lit(None) if reason else envelope["data"]).alias("data"),
            )

        return (
            when(envelope.isNull(), build_result("malformed"))
            .when(envelope["data"].isNull(), build_result("no_data"))
            .when(
                has_null(envelope, _envelope_schema(_ELEMENT_SCHEMAS[feed_type])),
                build_result("missing_field"),
            )
            .otherwise(build_result(None))
        )

    return let(_parse_envelope(feed_type), validate)


@cache
def compact_trade() -> Column:
    """Return ``struct(price, qty)`` if both values are quoted plain decimals, otherwise null."""
    trade = struct(
        parse_plain_decimal(price_text("raw")).alias("price"),
        parse_plain_decimal(extract_quantity_text("raw")).alias("qty"),
    )
    return let(trade, lambda x: when(x["price"].isNotNull() & x["qty"].isNotNull(), x))


@cache
def envelope_header() -> Column:
    """Return ``struct(channel, type)`` for a strict JSON object, otherwise null. Ignores ``data``."""
    return parse_strict_json("raw", _struct_type(channel=_TEXT, type=_TEXT))


@cache
def envelope_outline() -> Column:
    """Return ``envelope_header`` plus ``n_elements``, which is null unless ``data`` is an array.

    The common case, an array of objects, is tried first because the parser can skip their contents.
    """

    def parse_with_count(element_type: DataType) -> Column:
        return let(
            parse_strict_json("raw", _envelope_schema(element_type)),
            lambda x: x.withField("n_elements", array_size(x["data"])).dropFields(
                "data"
            ),
        )

    header_only = let(envelope_header(), lambda x: x.withField("n_elements", lit(None)))
    return coalesce(
        parse_with_count(_struct_type()), parse_with_count(_TEXT), header_only
    )


@cache
def unknown_keys() -> Column:
    """Return the top-level keys of the data elements that are not in the ``feed_type`` schema."""
    elements = from_json("raw", "data array<map<string, string>>")["data"]
    known_keys = [
        when(col("feed_type") == feed_type, lit(wire_schema(feed_type).names))
        for feed_type in _ELEMENT_SCHEMAS
    ]
    keys = flatten(transform(elements, lambda element: map_keys(element)))
    return array_except(keys, coalesce(*known_keys))
