"""Tests for market statistics edge cases that the shared test tables do not cover."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tapeworks.plans.catalog import load_sql_definition
from tapeworks.plans.markets import jobs
from tapeworks.tasks.tiles import find_top_peers
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import at, stored, write_tables


def quote(seq, seconds, symbol, mid):
    return stored(seq, seconds, symbol, bid=mid, ask=mid, bid_qty=1.0, ask_qty=1.0)


def test_candles_support_custom_interval(spark, tmp_path):
    times = [0, 299.999999, 300, -1]
    trades = [
        stored(seq, time, price=1.0 + seq, qty=1.0) for seq, time in enumerate(times)
    ]
    data_dir = write_tables(tmp_path, trades=trades)
    candles = jobs.candles_from_trades(spark, data_dir, timedelta(minutes=5))
    expected = [(at(-300), 4.0, 4.0), (at(0), 1.0, 2.0), (at(300), 3.0, 3.0)]
    assert_same_rows(
        candles.select("minute_start", "open_price", "close_price"), expected
    )


def test_volume_bars_sum_exactly_and_tolerate_extreme_quantities(spark, tmp_path):
    sizes = [0.1] * 501 + [1e300, 1.0]
    trades = [stored(seq, seq, price=1.0, qty=qty) for seq, qty in enumerate(sizes)]
    bars = jobs.volume_bars(spark, write_tables(tmp_path, trades=trades))
    assert_same_rows(bars.select("bar_no", "n_trades"), [(0, 500), (1, 2), (None, 1)])


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_bars_keep_eight_decimals_and_stay_distinct_on_bigint_overflow(
    request, tmp_path, session
):
    sizes = [49.99999999, 1, 1, 48.00000001] * 40 + [
        2.0**60,
        1,
        2.0**68,
        2.0**68,
        2.0**80,
        21,
        50,
    ]
    trades = [
        stored(seq, seq, price=1.0, qty=float(qty))
        for seq, qty in enumerate([*sizes, 1])
    ]
    bars = jobs.volume_bars(
        request.getfixturevalue(session), write_tables(tmp_path, trades=trades)
    )
    expected = [(bar_no, 2 * bar_no, 2) for bar_no in range(80)]
    expected += [
        (80, 160, 1),
        (80 + 2**60 // 50, 161, 2),
        (80 + (2**60 + 1 + 2**68) // 50, 163, 1),
    ]
    # The powers of two are 26, 6, 6 and 26 mod 50, so the qty=21 trade starts at bar offset 15.
    expected += [(None, 164, 1), (None, 165, 2), (None, 167, 1)]
    assert_same_rows(bars.select("bar_no", "start_seq", "n_trades"), expected)


def test_indicators_propagate_spike_across_many_blocks(strained, tmp_path):
    rng = random.Random(1)
    closes = [1e100 if minute == 5 else rng.uniform(1, 2) for minute in range(5000)]
    candles = [
        stored(
            n,
            60 * n,
            open_price=close,
            high=close,
            low=close,
            close_price=close,
            volume=1.0,
        )
        for n, close in enumerate(closes)
    ]
    series = pd.Series(closes)
    expected = zip(
        (candle["ts"] for candle in candles),
        series.ewm(span=12, adjust=False).mean(),
        series.ewm(span=26, adjust=False).mean(),
        series.diff().abs().fillna(0).ewm(alpha=1 / 14, adjust=False).mean(),
    )
    indicators = jobs.candle_indicators(
        strained, write_tables(tmp_path, candles=candles)
    )
    assert_same_rows(indicators.drop("provider", "symbol"), expected)


@pytest.mark.parametrize("name", ["return_correlations", "comoving_symbol_groups"])
def test_correlations_handle_ties_chains_gaps_and_constant_prices(
    strained, tmp_path, name
):
    rng = random.Random(1)
    shocks = [[rng.gauss(0, 0.01) for _ in range(90)] for _ in range(24)]
    paths = {f"chain{n}": list(map(sum, zip(*shocks[n : n + 6]))) for n in range(18)}
    paths |= {f"twin{n}": shocks[0] for n in range(7)}
    paths |= {"flat": [0.0] * 90, "wakes": [0.0] * 50 + shocks[1][50:]}
    paths |= {"early": shocks[2][:40], "brief": shocks[3][:20]}
    ticks = [
        quote(hour, 3600 * hour, symbol, math.exp(log_price))
        for symbol, path in paths.items()
        for hour, log_price in enumerate(path)
    ]
    data_dir = write_tables(tmp_path, ticks=ticks)
    expected = run_sql(load_sql_definition(name), data_dir)
    assert_same_rows(getattr(jobs, name)(strained, data_dir), expected)


def test_tile_correlation_is_numerically_stable_for_long_near_constant_series():
    noise = np.random.default_rng(1).normal(size=(2, 5000))
    series_a = np.where(np.arange(5000) < 2000, 1e6, noise[0])
    series_b = noise.sum(axis=0)[2000:]
    hours = [np.arange(5000), np.arange(2000, 5000)]
    sides = [True, True]
    columns = ["symbol", "hours", "returns", "is_left", "is_right"]
    peers = find_top_peers(
        pa.table([["A", "B"], hours, [series_a, series_b], sides, sides], columns),
        24,
        1,
    )
    expected = round(np.corrcoef(series_a[2000:], series_b)[0, 1], 9)
    assert_same_rows(peers, [("A", "B", expected, 3000), ("B", "A", expected, 3000)])


def reference_cash_values(data_dir):
    rate_expr = "last(mid ORDER BY ts, provider, seq, data_pos) AS rate"
    rates_sql = f"SELECT symbol, {rate_expr} FROM ({load_sql_definition('pair_quotes')}) GROUP BY 1 ORDER BY 1"
    adjacency = defaultdict(list)
    for row in run_sql(rates_sql, data_dir).to_pylist():
        base, neighbour = row["symbol"].split("/")
        adjacency[base].append((row["symbol"], neighbour, row["rate"]))
        adjacency[neighbour].append((row["symbol"], base, 1 / row["rate"]))
    values = {"ZUD": (0, None, 1.0)}
    for hops in range(1, len(adjacency)):
        visited = dict(values)
        for asset in adjacency:
            for symbol, neighbour, rate in adjacency[asset]:
                if neighbour in visited:
                    values.setdefault(
                        asset, (hops, symbol, visited[neighbour][2] * rate)
                    )
    return [(asset, *values.get(asset, (None, None, None))) for asset in adjacency]


def test_conversion_rates_match_reference_bfs(inputs):
    assert_same_rows(jobs.conversion_rates(*inputs), reference_cash_values(inputs[1]))


@pytest.mark.parametrize("first", ["ZUD", "NOT_CASH"])
def test_conversion_traverses_long_cycle_in_both_directions(spark, tmp_path, first):
    cycle = [first, *[f"A{n}" for n in range(21)], first]
    ticks = [
        quote(n, 0, f"{a}/{b}", 1.5) for n, (a, b) in enumerate(zip(cycle, cycle[1:]))
    ]
    data_dir = write_tables(tmp_path, ticks=ticks)
    assert_same_rows(
        jobs.conversion_rates(spark, data_dir), reference_cash_values(data_dir)
    )
