"""Tests for running jobs from the command line."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tapeworks.cli import build_parser, main
from tapeworks.plans.catalog import get_all_jobs


@pytest.mark.parametrize(
    ("command", "option", "value"),
    [
        ("book_depth data --depth 25", "depth", 25),
        ("book_depth data --as-of 2025-03-28T06:00", "as_of", datetime(2025, 3, 28, 6)),
        ("candles_from_trades data --interval 5min", "interval", timedelta(minutes=5)),
        ("book_raw_feed data --symbols A/B C/D", "symbols", ["A/B", "C/D"]),
        ("run_feeds data --output-dir out", "output_dir", "out"),
    ],
)
def test_job_parameters_are_exposed_as_cli_options(command, option, value):
    assert getattr(build_parser().parse_args(command.split()), option) == value


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in get_all_jobs())


def test_result_is_printed_or_saved(spark, odd_dir, tmp_path, capsys):
    main(["feeds_running", odd_dir])
    assert "feeds_running" in capsys.readouterr().out
    main(["book_depth", odd_dir, "--depth", "10", "--save", str(tmp_path / "depth")])
    assert max(pq.read_table(tmp_path / "depth")["depth_rank"].to_pylist()) == 10
