"""Tests for normalizing a non-JSON provider with a UDTF. All messages are synthetic."""

from tapeworks.operators.frames import text_frames
from tapeworks.operators.providers import UdtfNormalizer, enveloped_trades, normalize
from tapeworks.plans.decoding.jobs import normalize_fix_trades
from tapeworks.sinks.stores import quarantine
from tapeworks.tasks.fix_messages import FixTrades
from tests.support.compare import assert_same_rows
from tests.support.tables import at, frame, spark_table, trade_frame, write_tables

TRADE = "279=0|269=2|55=É/ZUD|270=1.5|271=2|272=20250330|273=00:00:07.25|"


def make_fix_message(entries):
    body = f"35=X|{entries}".replace("|", "\x01")
    header_and_body = f"8=FIX.4.4\x019={len(body.encode())}\x01{body}"
    return f"{header_and_body}10={sum(header_and_body.encode()) % 256:03d}\x01"


def test_decodes_trades_and_quarantines_invalid_messages_with_reason(spark, tmp_path):
    invalid = {
        make_fix_message(TRADE)[:-3]: "malformed",
        make_fix_message(TRADE).replace("1.5", "1.6"): "bad_checksum",
        make_fix_message(TRADE + TRADE.replace("271=2|", "")): "missing_field",
        make_fix_message(TRADE.replace("0330", "0230")): "malformed",
    }
    payloads = [
        make_fix_message(f"{TRADE}279=0|269=0|270=1|{TRADE}"),
        make_fix_message(""),
        "{}",
        *invalid,
    ]
    data_dir = write_tables(
        tmp_path, frames=[frame(*args, "trades") for args in enumerate(payloads)] * 2
    )
    trades = normalize_fix_trades(spark, data_dir, f"{tmp_path}/output")
    expected = [(0, position, "É/ZUD", at(7.25), 1.5, 2) for position in (0, 2)]
    assert_same_rows(trades.select(*trades.columns[3:]), expected)
    rejects = quarantine(spark, f"{tmp_path}/output").read()
    assert_same_rows(rejects.select("raw", "reason"), invalid.items())


def test_udtf_normalizer_works_alongside_other_normalizers(spark):
    frames = [
        trade_frame(1, at(1)),
        frame(2, make_fix_message(TRADE), "trades", provider="south"),
    ]
    messages = text_frames(
        spark_table(spark, "frames", [*frames, {**frames[1], "raw": "8=FIX"}])
    )
    normalizers = {
        ("north", "trades"): enveloped_trades,
        ("south", "trades"): UdtfNormalizer(FixTrades),
    }
    assert_same_rows(
        normalize(messages, normalizers).select("seq", "price"), [(1, 1), (2, 1.5)]
    )
