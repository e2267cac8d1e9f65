"""Exponential moving averages (EMAs) over full candle histories, computed without iteration.

``y[n] = w * x[n] + (1 - w) * y[n - 1]`` expands to a weighted sum of all inputs so far. It is
computed as a running sum within each block of candles, plus one carry-in value from earlier blocks.
"""

import math
import sys
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tapeworks.functions.numbers import floor_div
from tapeworks.operators.candles import build_minute_slices
from tapeworks.operators.cleaning import CANDLE_KEY, get_valid_candles
from tapeworks.scaling.running import FrameBounds, previous, row_count
from tapeworks.schemas import INSTRUMENT_KEY

_BLOCK_KEY = [*INSTRUMENT_KEY, "block"]
# Minimum weight of a block's oldest input. Caps the block size to stay well clear of underflow.
_MIN_BLOCK_WEIGHT = 1e-60


def compute_trend_indicators(
    candles: DataFrame, fast: int = 12, slow: int = 26, range_periods: int = 14
) -> DataFrame:
    """Compute fast and slow EMAs of the close and Wilder's average true range per valid candle."""
    if min(fast, slow, range_periods) < 2:
        raise ValueError("an indicator needs at least 2 periods")
    close = col("close_price")
    true_range = greatest("high", "prior.close_price") - least(
        "low", "prior.close_price"
    )
    inputs = (
        build_minute_slices(candles)
        .scan(
            get_valid_candles(candles),
            n=row_count(FrameBounds.BEFORE),
            prior=previous("close_price"),
        )
        .withColumns(
            {"ema_fast": close, "ema_slow": close, "avg_true_range": true_range}
        )
    )
    weights = {
        "ema_fast": 2 / (fast + 1),
        "ema_slow": 2 / (slow + 1),
        "avg_true_range": 1 / range_periods,
    }
    return _apply_ema(inputs.select(*CANDLE_KEY, "n", *weights), weights).select(
        *CANDLE_KEY, *weights
    )


def _apply_ema(df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Replace each column in ``weights`` with its EMA, ordered by the row number ``n``."""
    decays = {name: 1 - weight for name, weight in weights.items()}
    block_size = int(math.log(_MIN_BLOCK_WEIGHT, min(decays.values())))
    offset = col("n") % block_size
    decay_to_end = {
        name: F.pow(decay, block_size - 1 - offset) for name, decay in decays.items()
    }

    # Scale each input to its contribution to the EMA at the end of its block.
    contributions = df.withColumns(
        {
            name: col(name)
            * when(col("n") > 0, weight).otherwise(1.0)
            * decay_to_end[name]
            for name, weight in weights.items()
        }
    ).withColumn("block", floor_div("n", block_size))
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("n")
    averages = {}
    for name, decay in decays.items():
        decayed_carry_in = zeroifnull(f"{name}_before") * F.pow(decay, offset + 1)
        averages[name] = (
            F.sum(name).over(block_window) / decay_to_end[name] + decayed_carry_in
        )
    carry_in = _compute_block_carry_in(contributions, decays, block_size)
    return contributions.join(carry_in, _BLOCK_KEY, "left").withColumns(averages)


def _compute_block_carry_in(
    df: DataFrame, decays: Mapping[str, float], block_size: int
) -> DataFrame:
    """Propagate each full block's sum to later blocks until its decayed weight underflows."""
    max_block_gap = math.ceil(
        math.log(sys.float_info.min, max(decays.values())) / block_size
    )
    decayed_sums = [
        F.sum(col(name) * F.pow(decay, block_size * col("between"))).alias(
            f"{name}_before"
        )
        for name, decay in decays.items()
    ]
    return (
        df.groupBy(*_BLOCK_KEY)
        .agg(*[F.sum(name).alias(name) for name in decays], count("*").alias("n_rows"))
        .filter(col("n_rows") == block_size)
        .withColumn("between", explode(sequence(lit(0), lit(max_block_gap))))
        .groupBy(*INSTRUMENT_KEY, (col("block") + col("between") + 1).alias("block"))
        .agg(*decayed_sums)
    )
