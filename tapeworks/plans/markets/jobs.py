"""Jobs that analyse stored trades, ticks and candles."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tapeworks.functions.times import MINUTE
from tapeworks.operators import (
    assets,
    candles,
    correlations,
    executions,
    history,
    indicators,
    quotes,
    trades,
)
from tapeworks.sources.tables import read_table

# Fixed defaults instead of wall-clock times keep runs reproducible. Override them for your data.
REPLAY_START = datetime(2025, 3, 27)
REPLAY_END = datetime(2025, 3, 29)


def _read_by_kind(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        kind: read_table(spark, data_dir, name)
        for kind, name in history.KIND_TABLES.items()
    }


def normalized_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all five kinds of stored records, tagging each row with its kind."""
    return history.union_tagged_records(_read_by_kind(spark, data_dir))


def replay_history(
    spark: SparkSession,
    data_dir: str,
    start: datetime = REPLAY_START,
    end: datetime = REPLAY_END,
) -> DataFrame:
    """Replay a time range in global order, at each provider's replay level and resolution."""
    capabilities = read_table(spark, data_dir, "capabilities")
    return history.replay(_read_by_kind(spark, data_dir), capabilities, start, end)


def candles_from_trades(
    spark: SparkSession, data_dir: str, interval: timedelta = MINUTE
) -> DataFrame:
    """Aggregate stored trades into candles, for providers that do not publish their own."""
    return candles.trade_candles(read_table(spark, data_dir, "trades"), interval)


def candle_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample one-minute provider candles to five-minute, hourly and daily intervals."""
    return candles.resample_candles(read_table(spark, data_dir, "candles"))


def candle_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps of up to one hour in each candle series with the last close."""
    return candles.fill_gaps(read_table(spark, data_dir, "candles"))


def candle_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and the average true range over the full candle history."""
    return indicators.compute_trend_indicators(read_table(spark, data_dir, "candles"))


def reconcile_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each provider's candles against its recorded trades, per minute."""
    provider_candles = read_table(spark, data_dir, "candles")
    return candles.reconcile(provider_candles, read_table(spark, data_dir, "trades"))


def volume_bars(spark: SparkSession, data_dir: str, bar_size: int = 50) -> DataFrame:
    """Aggregate trades into bars by traded volume rather than by time."""
    return trades.build_volume_bars(read_table(spark, data_dir, "trades"), bar_size)


def rolling_ticker_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour high, low, volume and price change at each trade."""
    return trades.compute_trailing_stats(read_table(spark, data_dir, "trades"))


def daily_top_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List the symbols with the largest price moves per provider and day."""
    return trades.find_top_movers(read_table(spark, data_dir, "trades"), count)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers relative to the preceding trades as likely bad prints."""
    return trades.find_spikes(read_table(spark, data_dir, "trades"))


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the prevailing quote and classify it as a buy or sell."""
    ticks = read_table(spark, data_dir, "ticks")
    return executions.attach_quotes(read_table(spark, data_dir, "trades"), ticks)


def trade_costs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily execution costs: effective spread and one-minute price impact."""
    ticks = read_table(spark, data_dir, "ticks")
    return executions.compute_daily_execution_costs(
        read_table(spark, data_dir, "trades"), ticks
    )


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average spread and mid price per instrument and hour."""
    return quotes.compute_hourly_spreads(read_table(spark, data_dir, "ticks"))


def consolidated_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best bid and ask across all providers and flag crossed markets."""
    return quotes.consolidate(read_table(spark, data_dir, "ticks"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's daily volatility and maximum drawdown from its quotes."""
    return quotes.compute_daily_volatility(read_table(spark, data_dir, "ticks"))


def return_correlations(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each symbol's most correlated peers based on six-hour returns."""
    return correlations.find_most_correlated_peers(
        read_table(spark, data_dir, "ticks"), count
    )


def comoving_symbol_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Group symbols into connected components of the correlation graph."""
    return correlations.find_correlated_groups(
        read_table(spark, data_dir, "ticks"), threshold
    )


def triangle_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cross rate with the rate implied through a third asset, per minute."""
    return assets.compute_triangular_deviations(read_table(spark, data_dir, "ticks"))


def conversion_rates(
    spark: SparkSession, data_dir: str, cash: str = assets.CASH_ASSET
) -> DataFrame:
    """Value each asset in ``cash`` using the shortest conversion path through quoted symbols."""
    return assets.compute_cash_values(read_table(spark, data_dir, "ticks"), cash)
