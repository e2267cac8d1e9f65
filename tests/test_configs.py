"""Tests for startup config validation and the derived flush threshold."""

import math
import os

import pytest

from tapeworks.operators.frames import text_frames
from tapeworks.operators.segments import get_full_segments, summarize_unflushed_messages
from tapeworks.operators.subscriptions import (
    Subscriptions,
    flush_threshold,
    validate_configs,
)
from tapeworks.sources.configs import read_config_files
from tests.support.compare import assert_same_rows
from tests.support.tables import capability, config, frame, spark_table

THRESHOLDS = {
    (1000, 0.8): 800,
    (100, 0.29): 29,
    (100, 0.53): 52,
    (10, 0.05): 1,
    (10, 1.0): 10,
}


@pytest.fixture
def capabilities(spark):
    return spark_table(spark, "capabilities", [capability()])


def test_validation_reports_violated_rule(spark, capabilities):
    cases = [
        ({}, "valid"),
        ({"markets": []}, "valid"),
        ({"markets": ["Crypto"]}, "unreadable"),
        ({"r2_bucket": None}, "unreadable"),
        ({"reconnect_delay_secs": -1}, "unreadable"),
        ({"feeds": ["book cooked"]}, "unreadable"),
        ({"provider": "south", "buffer_capacity": 0}, "unknown_provider"),
        ({"buffer_capacity": 0, "buffer_swap_trigger": 2.0}, "zero_capacity"),
        ({"buffer_swap_trigger": 2.0}, "bad_trigger"),
        ({"buffer_swap_trigger": -1.0}, "bad_trigger"),
        ({"buffer_swap_trigger": math.nan}, "bad_trigger"),
        ({"max_reconnect_attempts": 0}, "zero_attempts"),
        ({"r2_upload_schedule": "hourly"}, "bad_schedule"),
        ({"symbols": []}, "no_symbols"),
        ({"feeds": []}, "no_data_feeds"),
    ]
    rows = [
        config(config_id, **overrides) for config_id, (overrides, _) in enumerate(cases)
    ]
    expected = [
        (config_id, verdict, "AAA/ZUD" if verdict == "no_data_feeds" else None)
        for config_id, (_, verdict) in enumerate(cases)
    ]
    verdicts = validate_configs(spark_table(spark, "feed_configs", rows), capabilities)
    assert_same_rows(verdicts, expected)


@pytest.mark.parametrize(("buffer", "expected"), THRESHOLDS.items())
def test_thresholds_are_computed_in_single_precision(
    spark, capabilities, buffer, expected
):
    row = config(buffer_capacity=buffer[0], buffer_swap_trigger=buffer[1])
    subscriptions = Subscriptions(
        spark_table(spark, "feed_configs", [row]), capabilities
    )
    assert (
        flush_threshold(*buffer) == subscriptions.listed().first().threshold == expected
    )


@pytest.mark.parametrize("buffer", [(0, 0.5), (10, -0.1), (10, 1.1), (10, math.nan)])
def test_rejects_invalid_buffer_settings(buffer):
    with pytest.raises(ValueError, match="buffer"):
        flush_threshold(*buffer)


def test_latest_valid_config_applies_to_both_modes(spark, capabilities):
    rows = [
        config(1, ["book raw", "book raw"]),
        config(2, ["book normalized"], buffer_capacity=10),
        config(3, ["book raw"], buffer_capacity=0),
    ]
    actual = Subscriptions(
        spark_table(spark, "feed_configs", rows), capabilities
    ).listed()
    expected = [("raw", 1, 2, 8), ("normalized", 1, 2, 8)]
    assert_same_rows(
        actual.select("mode", "n_configs", "config_id", "threshold"), expected
    )


def test_unconfigured_feed_flushes_every_800_messages(spark, capabilities):
    empty_subs = Subscriptions(spark_table(spark, "feed_configs", []), capabilities)
    messages = text_frames(
        spark_table(spark, "frames", [frame(seq, "é") for seq in range(1700)])
    )
    flushed = get_full_segments(messages, empty_subs).select(
        "first_seq", "last_seq", "raw_bytes"
    )
    pending = summarize_unflushed_messages(messages, empty_subs).select(
        "n_pending", "first_pending_seq"
    )
    assert_same_rows(flushed, [(0, 799, 1600), (800, 1599, 1600)])
    assert_same_rows(pending, [(100, 1600)])


def test_yaml_configs_behave_like_config_table(spark, capabilities, tmp_path):
    yaml = pytest.importorskip("yaml")
    documents = {
        "older.yml": yaml.safe_dump(
            {"feeds": [config(), config(buffer_capacity="many")]}
        ),
        "broken.yml": "feeds: [",
        "newer.yaml": yaml.safe_dump({"feeds": [config(buffer_capacity=10)]}),
    }
    for mtime_offset, (name, text) in enumerate(documents.items()):
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (1000 + mtime_offset, 1000 + mtime_offset))
    configs = read_config_files(spark, str(tmp_path))
    verdicts = validate_configs(configs, capabilities).orderBy("config_id").collect()
    assert [row.verdict for row in verdicts] == [
        "valid",
        "unreadable",
        "unreadable",
        "valid",
    ]
    assert Subscriptions(configs, capabilities).listed().first().threshold == 8
