"""The models beat their baselines on held-out data without look-ahead bias."""

import json
import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median_low

import numpy as np

from tapeworks.models.anomalies import (
    count_hourly_errors,
    build_hourly_profile,
    score_hours,
)
from tapeworks.models.message_volume import build_volume_examples
from tapeworks.plans.catalog import load_sql_definition
from tapeworks.plans.models import jobs
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import (
    at,
    frame,
    read_rows,
    spark_table,
    trade_frame,
    write_tables,
)

HOUR = timedelta(hours=1)
MOVES_SQL = f"""
    SELECT
        provider, symbol, seq, data_pos, ts,
        lead(mid) OVER quotes > mid AS went_up,
        lead(ts) OVER quotes AS next_ts
    FROM ({load_sql_definition("good_quotes")})
    WINDOW quotes AS (PARTITION BY provider, symbol ORDER BY n)
    QUALIFY lead(mid) OVER quotes <> mid
"""


def test_classifier_scores_exactly_the_holdout_moves(inputs):
    scored = jobs.next_move_classifier(*inputs)
    holdout_sql = (
        f"SELECT * EXCLUDE (next_ts) FROM ({MOVES_SQL}) WHERE ts >= '2025-03-29'"
    )
    assert_same_rows(
        scored.filter("p_up BETWEEN 0 AND 1").drop("p_up"),
        run_sql(holdout_sql, inputs[1]),
    )


def test_classifier_beats_base_rate_without_lookahead(spark, sample_dir, tmp_path):
    base_rate_sql = (
        f"SELECT avg(went_up::INT) FROM ({MOVES_SQL}) WHERE next_ts < '2025-03-29'"
    )
    base_rate = run_sql(base_rate_sql, sample_dir)[0][0].as_py()
    scored = jobs.next_move_classifier(spark, sample_dir)
    went_up, p_up = np.array(scored.select("went_up", "p_up").collect()).T
    assert np.mean((p_up - went_up) ** 2) < 0.9 * np.mean((base_rate - went_up) ** 2)

    cutoff = at(-12 * 3600)
    history = [
        row
        for row in read_rows(sample_dir, "ticks")
        if row["ts"] and row["ts"] < cutoff
    ]
    backtest = jobs.next_move_classifier(spark, write_tables(tmp_path, ticks=history))
    assert_same_rows(backtest, scored.join(backtest, scored.columns[:4], "left_semi"))


def hourly_counts(data_dir):
    hour_expr = "date_trunc('hour', recv_ts)"
    messages_sql = f"SELECT provider, symbol, feed_type, {hour_expr} FROM ({load_sql_definition('text_frames')})"
    return Counter(
        tuple(row.values()) for row in run_sql(messages_sql, data_dir).to_pylist()
    )


def test_forecast_covers_every_hour_of_every_known_feed(inputs):
    counts = hourly_counts(inputs[1])
    start = at(2 * 86_400)
    feeds = {key[:3] for key in counts if key[3] < start}
    feed_hours = [(*feed, start + hour * HOUR) for feed in feeds for hour in range(24)]
    forecasts = jobs.message_volume_forecast(*inputs).filter(
        "forecast BETWEEN 0 AND 1e9"
    )
    assert_same_rows(
        forecasts.drop("forecast"), [(*key, counts[key]) for key in feed_hours]
    )


def test_forecast_beats_naive_baseline_without_lookahead(spark, sample_dir, tmp_path):
    counts = hourly_counts(sample_dir)
    forecasts = jobs.message_volume_forecast(spark, sample_dir)
    rows = [tuple(row.values()) for row in forecasts.toArrow().to_pylist()]
    actual, forecast, naive = np.log1p(
        [
            (count, forecast, counts[*feed, hour - HOUR])
            for *feed, hour, count, forecast in rows
        ]
    ).T
    assert np.mean((forecast - actual) ** 2) < 0.8 * np.mean((naive - actual) ** 2)

    cutoff = at(60 * 3600)
    history = [
        row for row in read_rows(sample_dir, "frames") if row["recv_ts"] < cutoff
    ]
    backtest = jobs.message_volume_forecast(
        spark, write_tables(tmp_path, frames=history)
    )
    until_cutoff = [
        df.filter(df.hour_start <= cutoff).drop("n_messages")
        for df in (backtest, forecasts)
    ]
    assert_same_rows(*until_cutoff)


def test_forecast_uses_full_history_and_epoch_timestamp_adds_few_rows(spark, tmp_path):
    recent = [frame(1800 * step, "a") for step in range(96) if step % 7]
    old = [frame(-100 * 86_400 + 60 * step, "a") for step in range(720)]
    with_old, without_old = (
        jobs.message_volume_forecast(
            spark, write_tables(tmp_path / name, frames=frames)
        )
        for name, frames in (("all", old + recent), ("recent", recent))
    )
    assert (
        abs(min(with_old.collect()).forecast - min(without_old.collect()).forecast)
        > 0.01
    )

    start = at(2 * 86_400)
    epoch_frame = frame(-int(at(0).timestamp()), "a")
    examples = build_volume_examples(
        spark_table(spark, "frames", [epoch_frame, *recent]), start
    ).collect()
    assert len(examples) < 100
    assert (
        sum(row.weight for row in examples) > (start - epoch_frame["recv_ts"]) // HOUR
    )


def test_liquidity_clusters_are_kmeans_optimum_of_expected_features(inputs):
    features_sql = f"""
        SELECT
            provider, symbol, ln(count(*)) AS log_quotes,
            ln(1 + avg(10000 * (ask - bid) / mid)) AS log_spread,
            ln(1 + avg(bid_qty + ask_qty)) AS log_size
        FROM ({load_sql_definition("good_quotes")})
        GROUP BY ALL
    """
    clusters = jobs.liquidity_clusters(*inputs)
    assert_same_rows(clusters.drop("cluster_id"), run_sql(features_sql, inputs[1]))
    values = np.array([row[2:] for row in clusters.collect()])
    points = ((values - values.mean(axis=0)) / values.std(axis=0))[:, :3]
    labels = values[:, 3]
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()


def test_clustering_handles_fewer_instruments_than_clusters(spark, tmp_path):
    quote = {
        "seq": 1,
        "data_pos": 0,
        "ts": at(0),
        "bid": 1,
        "ask": 2,
        "bid_qty": 1,
        "ask_qty": 1,
    }
    ticks = [{**quote, "provider": "north", "symbol": symbol} for symbol in "ABC"]
    clusters = jobs.liquidity_clusters(spark, write_tables(tmp_path, ticks=ticks))
    assert [row.cluster_id for row in clusters.collect()] == [0, 0, 0]


def scored_hours(spark, frames, lines):
    errors = count_hourly_errors(spark_table(spark, "log_lines", lines))
    return score_hours(
        build_hourly_profile(spark_table(spark, "frames", frames), errors)
    )


def test_flags_exactly_the_injected_anomalies(spark):
    rng, frames = random.Random(1), []
    anomalies = {
        5: "rate",
        10: "rate",
        20: "size",
        30: "latency",
        40: "rejects",
        45: "trouble",
    }
    for hour in range(48):
        signal = anomalies.get(hour)
        for second in range({5: 0, 10: 900}.get(hour, rng.randrange(30, 50))):
            received = 3600 * hour + second
            sent = at(
                received - (20 if signal == "latency" else rng.uniform(0.01, 0.03))
            )
            trade = {
                "symbol": "AAA/ZUD",
                "price": 1,
                "qty": 1,
                "timestamp": sent.isoformat(),
            }
            trade["note"] = "x" * (3000 if signal == "size" else rng.randrange(20))
            trade["qty"] = None if signal == "rejects" and second % 2 else 1
            raw = json.dumps({"channel": "trade", "type": "update", "data": [trade]})
            frames.append(frame(received, raw, "trades"))
    error = f"[{at(45 * 3600):%Y-%m-%d %H:%M:%S}] [ERROR] north | AAA/ZUD | Trades | timed out"
    lines = [
        {"log_id": 1, "line_no": n, "utc_offset_min": 0, "line": error}
        for n in range(40)
    ]
    scores = scored_hours(spark, frames, lines)
    expected = [(at(3600 * hour), signal) for hour, signal in anomalies.items()]
    assert_same_rows(
        scores.filter("is_anomaly").select("hour_start", "top_signal"), expected
    )


def test_flags_latency_beyond_first_element_and_scores_gaps_by_full_duration(spark):
    frames = []
    for hour in set(range(48)) - {10, *range(20, 28)}:
        for received in range(3600 * hour, 3600 * hour + 40):
            trailing_timestamps = [at(received - (600 if hour == 5 else 0.02))] * 4
            frames.append(
                trade_frame(received, at(received - 0.02), *trailing_timestamps)
            )
    scores = scored_hours(spark, frames, [])
    late, short_gap, long_gap = (
        scores.filter("is_anomaly").orderBy("hour_start").collect()
    )
    assert (late.top_signal, late.n_messages, late.median_latency_us) == (
        "latency",
        40,
        600e6,
    )
    assert (short_gap.n_hours, long_gap.n_hours, long_gap.top_signal) == (1, 8, "rate")
    assert long_gap.score > short_gap.score


def test_every_hour_with_messages_gets_a_finite_score(strained, odd_dir):
    scores = jobs.feed_anomaly_scores(strained, odd_dir)
    finite_scores = scores.filter("n_messages > 0 AND score BETWEEN 0 AND 1e9")
    expected = [(*key, count) for key, count in hourly_counts(odd_dir).items()]
    assert_same_rows(finite_scores.select(*scores.columns[1:6]), expected)
    medians_sql = f"""
        SELECT
            provider, symbol, feed_type, date_trunc('hour', recv_ts) AS hour_start,
            list(latency_us ORDER BY latency_us)[(count(*) + 1) // 2] AS median_latency_us
        FROM ({load_sql_definition("latencies")})
        GROUP BY ALL
    """
    latencies = scores.select(*scores.columns[1:5], "median_latency_us").dropna()
    assert_same_rows(latencies, run_sql(medians_sql, odd_dir))


def is_anomalous(hour, baseline):
    limits = {
        "median_bytes": 8 * baseline["median_bytes"],
        "median_latency_us": baseline["median_latency_us"] + 1_000_000,
        "reject_share": baseline["reject_share"] + 0.5,
    }
    over_limit = any(
        hour[name] is not None and hour[name] > limit for name, limit in limits.items()
    )
    return not 0 < hour.n_messages <= 8 * baseline["n_messages"] or (
        hour.n_messages >= 5 and over_limit
    )


def test_anomaly_recall_is_at_least_90_percent_on_steady_feeds(spark, sample_dir):
    scores = jobs.feed_anomaly_scores(spark, sample_dir)
    feeds = defaultdict(list)
    flags = ([], [])
    for hour in scores.filter("source = 'watched_frames'").collect():
        feeds[hour[1:4]].append(hour)
    end = max(hour.hour_start for hours in feeds.values() for hour in hours)
    for hours in feeds.values():
        assert {row.hour_start for row in hours} == {
            end - lag * HOUR for lag in range(len(hours))
        }
        values = [
            [value for value in column if value is not None] for column in zip(*hours)
        ]
        baseline = {
            name: median_low(non_null or [0])
            for name, non_null in zip(scores.columns, values)
        }
        for hour in hours if baseline["n_messages"] >= 10 else []:
            flags[is_anomalous(hour, baseline)].append(hour.is_anomaly)
    assert np.mean(flags[False]) <= 0.1 and np.mean(flags[True]) >= 0.9
