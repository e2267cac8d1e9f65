"""Tests for message payload parsing. The malformed messages are synthetic."""

from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col, lit

from tapeworks.functions.text import price_text
from tapeworks.functions.times import parse_provider_time
from tapeworks.operators import providers
from tapeworks.operators.decode import validate_messages, decode
from tapeworks.operators.frames import (
    drop_snapshots,
    summarize_envelopes,
    filter_raw_feed,
    text_frames,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import at, frame, spark_table

ELEMENT = (
    '{"asks":[{"price":100.5,"qty":2}],"bids":[{"price":99.5,"qty":1.25},{"price":89.5,"qty":0}],'
    '"checksum":7,"symbol":"AAA/ZUD","timestamp":"2025-03-30T00:00:07Z"}'
)
BOOK = f'{{"channel":"book","type":"update","data":[{ELEMENT}]}}'


def messages(spark, payloads, feed_type="book"):
    rows = [frame(seq, payload, feed_type) for seq, payload in enumerate(payloads)]
    return text_frames(spark_table(spark, "frames", rows))


def test_validation_assigns_expected_reject_reasons(spark):
    reasons = {
        BOOK: None,
        f" \n{BOOK}\t": None,
        BOOK.replace('"checksum"', '"extra":{"a":[1]},"checksum"'): None,
        BOOK.replace(ELEMENT, ""): None,
        BOOK.replace("2025-03-30T00:00:07Z", "pending"): None,
        "": "malformed",
        '{"channel":': "malformed",
        f"[{BOOK}]": "malformed",
        f"{BOOK} and more": "malformed",
        f"{BOOK},{BOOK}": "malformed",
        f'{BOOK},{{"_tapeworks_seal":0}}]}}': "malformed",
        BOOK.replace('"', "'"): "malformed",
        BOOK.replace("100.5", '"100.5"'): "malformed",
        BOOK.replace("100.5", '"NaN"'): "malformed",
        BOOK.replace("100.5", "NaN"): "malformed",
        BOOK.replace('"checksum":7', '"checksum":7.5'): "malformed",
        '{"channel":"heartbeat"}': "no_data",
        '{"data":null}': "no_data",
        '{"data":[]}': "missing_field",
        BOOK.replace('"checksum":7,', ""): "missing_field",
        BOOK.replace(ELEMENT, f"{ELEMENT},null"): "missing_field",
        BOOK.replace('"qty":2', '"Qty":2'): "missing_field",
    }
    validated = validate_messages(messages(spark, reasons))
    assert_same_rows(validated.select("raw", "reason"), reasons.items())


def test_book_message_decodes_to_one_row_per_level(spark):
    levels = decode(messages(spark, [BOOK]), "book")
    expected = [("bid", 0, 99.5, 1.25), ("bid", 1, 89.5, 0.0), ("ask", 0, 100.5, 2.0)]
    assert_same_rows(levels.select("side", "level_pos", "price", "qty"), expected)
    assert_same_rows(levels.select("ts", "checksum"), 3 * [(at(7), 7)])


def test_compact_trades_require_decimal_price_and_qty_but_not_valid_json(spark):
    payloads = [
        '{"p":"1.50","q":"-2"',
        '{"p":"1e3","q":"2"}',
        '{"p":"1"}',
        '{"p":"1\n","q":"2"}',
    ]
    trades = decode(messages(spark, payloads, "trades"), "trades")
    assert_same_rows(
        trades.select("msg_type", "ts", "price", "qty"), [(None, at(0), 1.5, -2.0)]
    )


def test_price_text_is_extracted_by_substring_search(spark):
    prices = {
        '{"p":"1.50","q":"2"}': "1.50",
        '{"p":""}': "",
        '{"p": "1"}': None,
        '{"p":1}': None,
        '{"p":"1': None,
        '{"a":{"p":"7"},"p":"8"}': "7",
        '{"p":"a\\"b"}': "a\\",
        "x" * 100_000 + '"p":"9"': "9",
    }
    assert_same_rows(
        messages(spark, prices).select("raw", price_text("raw")), prices.items()
    )


def test_provider_timestamps_are_parsed_strictly_and_truncated_to_microseconds(spark):
    timestamps = {
        "2025-03-30T00:00:01.999999999Z": at(1.999999),
        "2025-03-30T02:00:00+02:00": at(0),
        "2025-03-29T00:30:00-23:30": at(0),
        "1969-12-31T23:59:59.9999999Z": datetime(
            1969, 12, 31, 23, 59, 59, 999_999, timezone.utc
        ),
        "2025-03-30T00:00:00": None,
        "2025-03-30 00:00:00Z": None,
        "2025-02-29T00:00:00Z": None,
        "2025-03-30T00:00:60Z": None,
        "2025-03-30T00:00:00.1234567890Z": None,
    }
    parsed = messages(spark, timestamps).select("raw", parse_provider_time("raw"))
    assert_same_rows(parsed, timestamps.items())


def test_envelope_summary_does_not_validate_data_elements(spark):
    payloads = [
        '{"type":"x","data":[1,null,{}]}',
        '{"data":"[1]"}',
        '{"data":[1]} x',
        "[]",
    ]
    summaries = summarize_envelopes(messages(spark, payloads))
    expected = [(0, True, "x", 3), (1, True, None, None)]
    expected += [(2, False, None, None), (3, False, None, None)]
    assert_same_rows(
        summaries.select("seq", "is_object", "msg_type", "n_elements"), expected
    )


def test_only_well_formed_snapshots_are_dropped(spark):
    dropped = ['{ "type" : "snapshot" }', '{"type":"sn\\u0061pshot"}']
    retained = [
        '{"type":"Snapshot"}',
        '{"type":"snapshot"',
        '{"a":{"type":"snapshot"}}',
    ]
    filtered = drop_snapshots(messages(spark, dropped + retained))
    assert_same_rows(filtered.select("raw"), zip(retained))


def test_raw_feed_filters_by_feed_type_and_symbols(spark):
    rows = [
        frame(1, "a"),
        frame(2, "b", symbol="X/Y"),
        frame(3, "c", "ticks"),
        frame(4, None),
    ]
    frames = spark_table(spark, "frames", [*rows, frame(5, "d", frame_kind="error")])
    assert_same_rows(
        filter_raw_feed(frames, "book", ["AAA/ZUD"]).select("raw"), [("a",)]
    )
    assert filter_raw_feed(frames, "book", []).isEmpty()
    with pytest.raises(ValueError, match="feed type"):
        filter_raw_feed(frames, "Book")


def test_new_provider_needs_only_its_own_normalizer(spark):
    def normalize_price_only(df):
        defaults = {"data_pos": lit(0), "qty": lit(None), "ts": col("recv_ts")}
        parsed = {"feed_symbol": col("symbol"), "price": col("raw").cast("double")}
        return df.withColumns(defaults | parsed)

    rows = [
        frame(1, '{"p":"1","q":"2"}', "trades"),
        frame(2, "3.5", "trades", provider="south"),
    ]
    frames = text_frames(spark_table(spark, "frames", rows))
    base = {("north", "trades"): providers.compact_trades}
    extended = {**base, ("south", "trades"): normalize_price_only}
    for normalizers, expected in [
        ({}, []),
        (base, [(1, 2)]),
        (extended, [(1, 2), (3.5, None)]),
    ]:
        assert_same_rows(
            providers.normalize(frames, normalizers).select("price", "qty"), expected
        )
