"""Check jobs against hand-computed results at thresholds, ties and day boundaries."""

import math
from datetime import date

import pytest

from tapeworks.plans.catalog import get_all_jobs
from tapeworks.schemas import TABLE_SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.parallel import prefetch_results
from tests.support.tables import (
    at,
    capability,
    config,
    frame,
    log,
    stored,
    trade_frame,
    write_tables,
)

DAY, TICK = 86_400, 1e-6
TODAY = date(2025, 3, 30)
YESTERDAY = date(2025, 3, 29)
TOMORROW = date(2025, 3, 31)


def trade(seq, seconds, price=10.0, qty=1.0, **overrides):
    return stored(seq, seconds, price=float(price), qty=float(qty), **overrides)


def quote(seq, seconds, bid, ask, **overrides):
    return stored(
        seq, seconds, bid=bid, ask=ask, **{"bid_qty": 1, "ask_qty": 1, **overrides}
    )


def candle(seq, seconds, low, high):
    return stored(
        seq, seconds, open_price=low, high=high, low=low, close_price=high, volume=1
    )


def rising_quotes():
    """Yield rising quotes: minute m has order flow m + 1 and a return of twice that in bps."""
    mid = 100.0
    for minute in range(11):
        mid *= math.exp(2 * (minute + 1) / 10_000)
        yield quote(minute, 60 * minute, mid - 0.5, mid + 0.5, bid_qty=minute)
        yield quote(
            minute, 60 * min(minute, 9), mid, mid, bid_qty=minute, symbol="NINE/MINUTES"
        )


# Job name -> (input tables, columns to compare, expected rows).
CASES = {
    "consolidated_quotes": (
        {
            "ticks": [
                quote(1, 0, 10, 11, provider="south"),
                quote(1, 60, 10, 12),
                quote(2, 60 + TICK, 1, 2),
                quote(3, 60 + TICK, 13, 14),
                quote(2, 61, 11, 12, provider="south"),
            ]
        },
        "ts n_providers best_bid bid_provider best_ask ask_provider is_crossed",
        [
            (at(0), 1, 10, "south", 11, "south", False),
            (at(60), 2, 10, "north", 11, "south", False),
            (at(60 + TICK), 1, 13, "north", 14, "north", False),
            (at(61), 2, 13, "north", 12, "south", True),
        ],
    ),
    "trades_with_quotes": (
        {
            "ticks": [quote(1, 0, 1, 2), quote(2, 0, 9, 11)],
            "trades": [
                trade(1, -TICK, 11),
                trade(2, 0, 11),
                trade(3, 1, 10),
                trade(4, 300, 9),
                trade(5, 300 + TICK, 9),
            ],
        },
        "seq bid trade_side",
        [
            (1, None, "unknown"),
            (2, 9, "buy"),
            (3, 9, "unknown"),
            (4, 9, "sell"),
            (5, None, "unknown"),
        ],
    ),
    "trade_costs_daily": (
        {
            "ticks": [
                quote(1, -301, 99, 101),
                quote(2, 59, 101, 103),
                quote(3, 60, 49, 51),
            ],
            "trades": [
                trade(1, -1, 101, 3),
                trade(2, -2, 99, 1),
                trade(3, 0, 150),
                trade(4, 60, 50),
                trade(5, 61, 49, 2),
            ],
        },
        "day n_trades buy_qty sell_qty effective_bps impact_bps",
        [(YESTERDAY, 2, 3, 1, 200, 300), (TODAY, 1, 0, 2, 400, 0)],
    ),
    "time_weighted_spread": (
        {"ticks": [quote(1, -60, 1, 99), quote(2, -60, 9, 11), quote(3, 100, 17, 23)]},
        "hour_start covered_us mean_spread mean_mid",
        [(at(-3600), 60_000_000, 2, 10), (at(0), 400_000_000, 5, 17.5)],
    ),
    "realized_volatility": (
        {
            "ticks": [
                quote(seq, seconds, mid, mid)
                for seq, (seconds, mid) in enumerate(
                    [(-1, 9), (0, 4), (300 - TICK, 1), (300, 2)]
                )
            ]
        },
        "day n_returns volatility max_drawdown",
        [(YESTERDAY, 0, None, 0), (TODAY, 1, math.log(2), 0.75)],
    ),
    "rolling_ticker_stats": (
        {
            "trades": [
                trade(1, 0, 50),
                trade(2, TICK, 10),
                trade(3, DAY, 20),
                trade(4, DAY, 5, 2),
            ]
        },
        "seq high low volume vwap price_change change_pct",
        [
            (1, 50, 50, 1, 50, 0, 0),
            (2, 50, 10, 2, 30, -40, -80),
            (3, 20, 5, 4, 10, 10, 100),
            (4, 20, 5, 4, 10, -5, -50),
        ],
    ),
    "price_spikes": (
        {
            "trades": [
                trade(n, 0, p)
                for n, p in enumerate([100] * 4 + [900, 105, 95, 106, 94])
            ]
        },
        "seq ref_price ratio",
        [(7, 100, 1.06), (8, 100, 0.94)],
    ),
    "triangle_price_gaps": (
        {
            "ticks": [
                quote(1, 0, 2, 2, symbol="A/B"),
                quote(1, 1, 9, 9, symbol="B/C"),
                quote(2, 1, 3, 3, symbol="B/C"),
                quote(1, 60 - TICK, 4, 4, symbol="A/C"),
                quote(2, 60, 6, 6, symbol="A/C"),
            ]
        },
        "minute_start base_asset via_asset quote_asset direct_rate implied_rate ratio",
        [(at(0), "A", "B", "C", 4, 6, 1.5)],
    ),
    "candle_rollups": (
        {
            "candles": [
                candle(1, -60, 1, 2),
                candle(2, 0, 3, 9),
                candle(3, 299, 2, 4),
                candle(4, 300, 5, 6),
                candle(5, 600, 1, 99),
                candle(6, 600, 8, 7),
            ]
        },
        "width_minutes period_start open_price high low close_price n_minutes",
        [
            *((width, at(-60 * width), 1, 2, 1, 2, 1) for width in (5, 60, 1440)),
            (5, at(0), 3, 9, 2, 4, 2),
            (5, at(300), 5, 6, 5, 6, 1),
            *((width, at(0), 3, 9, 2, 6, 3) for width in (60, 1440)),
        ],
    ),
    "candle_gap_fill": (
        {
            "candles": [
                candle(1, -60, 1, 2),
                candle(2, 59 * 60, 3, 4),
                candle(3, 120 * 60, 5, 6),
            ]
        },
        "minute_start open_price volume is_filled",
        [
            (at(-60), 1, 1, False),
            (at(59 * 60), 3, 1, False),
            (at(120 * 60), 5, 1, False),
            *((at(60 * minute), 2, 0, True) for minute in range(59)),
        ],
    ),
    "reconcile_candles": (
        {
            "candles": [candle(seq, 60 * seq, 9, 11) for seq in range(3)],
            "trades": [
                trade(1, -TICK),
                trade(2, 0, 9),
                trade(3, 60 - TICK, 11, 2),
                trade(4, 60, 11.5),
                trade(1, 0, symbol="NO/CANDLES"),
            ],
        },
        "minute_start n_trades trade_volume candle_volume status",
        [
            (at(-60), 1, 1, None, "no_candle"),
            (at(0), 2, 3, 1, "inside"),
            (at(60), 1, 1, 1, "outside"),
            (at(120), 0, None, 1, "no_trades"),
        ],
    ),
    "replay_history": (
        {
            "capabilities": [
                capability(replay_level="TickBookAndTrade", resolution="Second")
            ],
            "trades": [trade(1, -3 * DAY - TICK), trade(2, -3 * DAY), trade(3, -DAY)],
            "ticks": [quote(7, -3 * DAY + 0.9, 1, 2, last_price=4, volume=5)],
            "candles": [candle(1, -2 * DAY, 1, 2)],
            "book_messages": [
                stored(
                    9,
                    -DAY - TICK,
                    bids=[{"price": 1, "qty": 2}],
                    asks=[{"price": 3, "qty": 4}],
                )
            ],
        },
        "replay_pos ts kind side price qty",
        [
            (1, at(-3 * DAY), "tick", None, 4, 5),
            (2, at(-3 * DAY), "trade", None, 10, 1),
            (3, at(-DAY - 1), "book", "ask", 3, 4),
            (4, at(-DAY - 1), "book", "bid", 1, 2),
        ],
    ),
    "price_impact_regression": (
        {"ticks": list(rising_quotes())},
        "symbol n_minutes slope intercept r_squared",
        [("AAA/ZUD", 10, 2, 0, 1)],
    ),
    "feed_outages": (
        {
            "log_lines": log(
                (-5, "stopped"),
                (-5, "started"),
                (-2, "reconnecting attempt 1/5"),
                (0, "timed out"),
                (1, "reconnecting attempt 2/5"),
                (3, "reconnected"),
                (9, "reconnect failed"),
            )
        },
        "outage_no start_ts cause n_attempts gave_up ended_by down_secs",
        [
            (1, at(-5), "stopped", 0, False, "started", 0),
            (2, at(-2), "reconnecting", 2, False, "reconnected", 5),
            (3, at(9), "reconnect_failed", 0, True, None, None),
        ],
    ),
    "feed_uptime_daily": (
        {
            "log_lines": log(
                (-40, "stopped"),
                (-10, "started"),
                (DAY + 5, "stopped"),
                (DAY + 20, "oops"),
            )
        },
        "day observed_secs up_secs availability",
        [(YESTERDAY, 40, 10, 0.25), (TODAY, DAY, DAY, 1), (TOMORROW, 20, 5, 0.25)],
    ),
    "feeds_running_history": (
        {
            "log_lines": log(
                (0, "started"), (1, "stopped"), (1, "started"), (3, "stopped")
            )
            + log(
                (2, "stopped"), (3, "started"), (4, "oops"), feed_type="Ticks", log_id=2
            )
        },
        "ts feeds_up feeds_down went_down",
        [(at(0), 1, 0, 0), (at(1), 1, 0, 0), (at(2), 1, 1, 0), (at(3), 1, 1, 1)],
    ),
    "feed_silences": (
        {
            "frames": [
                frame(0, "a"),
                frame(1800, "a"),
                frame(3601, "a"),
                frame(3000, None),
            ],
            "log_lines": log(
                (1700, "stopped"), (1810, "started"), (3600, "reconnect failed")
            ),
        },
        "start_ts end_ts silent_us down_us",
        [(at(1800), at(3601), 1_801_000_000, 11_000_000)],
    ),
    "feed_latency": (
        {
            "frames": [
                trade_frame(-1, at(-3)),
                trade_frame(0, at(1), at(-2), at(-3), at(-DAY)),
            ]
        },
        "day n_elements n_negative min_us p50_us p99_us",
        [
            (YESTERDAY, 1, 0, *[2_000_000] * 3),
            (TODAY, 4, 1, -(10**6), 2_000_000, DAY * 10**6),
        ],
    ),
    "reconnect_policy_audit": (
        {
            "feed_configs": [config()],
            "capabilities": [capability()],
            "log_lines": log(
                (0, "reconnecting attempt 1/5"),
                (0, "reconnecting attempt 1/5"),
                (5, "reconnecting attempt 5/5"),
                (9, "reconnecting attempt 6/9"),
            ),
        },
        "n_attempts n_over_limit n_too_soon n_other_limit",
        [(3, 1, 1, 1)],
    ),
    "stream_trade_bursts": (
        {"trades": [trade(3, -30, 5), trade(1, 30, 7, 2), trade(2, 90 + TICK, 9)]},
        "start_ts end_ts n_trades volume high low",
        [(at(-30), at(30), 2, 3, 7, 5), (at(90 + TICK), at(90 + TICK), 1, 1, 9, 9)],
    ),
    "stream_trade_quote_check": (
        {
            "ticks": [quote(1, -10, 8, 9), quote(2, 10, 11, 12)],
            "trades": [trade(1, 0, 8), trade(2, TICK, 8), trade(3, 20 + TICK)],
        },
        "seq n_quotes low_bid high_ask is_outside",
        [(1, 2, 8, 12, False), (2, 1, 11, 12, True), (3, 0, None, None, None)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("boundaries")

    def run_job(name):
        tables, columns, _ = CASES[name]
        data_dir = write_tables(
            root / name, **{**dict.fromkeys(TABLE_SCHEMAS, []), **tables}
        )
        return get_all_jobs()[name](spark, data_dir).select(columns.split())

    yield from prefetch_results(request, run_job)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows_at_boundaries(results, name):
    assert_same_rows(results[name].result(), CASES[name][2])
