"""Approximate aggregates from fixed-size, mergeable sketches that scale to an entire provider."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    call_function,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    size,
    xxhash64,
)

from tapeworks.functions.numbers import bit_mask, bitmap_word_index, is_finite
from tapeworks.functions.times import utc_date
from tapeworks.operators.delivery import compute_element_latencies
from tapeworks.operators.entries import explode_sides, is_snapshot
from tapeworks.schemas import INSTRUMENT_KEY, MESSAGE_ROW_KEY

_PERCENTILES = (50, 90, 99)
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# With 2 ** 14 registers, a distinct count has a standard error of 0.8%.
_HLL_BITS = 14
# Tracking 10 / share items bounds a frequent-items sketch's error to a third of that share.
_TRACKED_PER_SHARE = 10


def estimate_latency_quantiles(messages: DataFrame) -> DataFrame:
    """Estimate latency percentiles per provider and feed type, plus a rollup as feed type ``all``."""
    quantiles = [percent / 100 for percent in _PERCENTILES]
    estimates = percentile_approx(
        col("latency_us").cast("double"), quantiles, _QUANTILE_ACCURACY
    )
    return (
        compute_element_latencies(messages)
        .withColumn("feed_type", explode(array("feed_type", lit("all"))))
        .groupBy("provider", "feed_type")
        .agg(
            count("*").alias("n_elements"),
            *[
                estimates[i].alias(f"p{percent}_us")
                for i, percent in enumerate(_PERCENTILES)
            ],
        )
    )


def build_entry_bitmaps(order_messages: DataFrame) -> DataFrame:
    """Set one bit per timestamped message, keyed by its day and number of order entries.

    Setting a bit is idempotent, so bitmaps from overlapping runs still give exact counts.
    """
    n_entries = size(array_compact(_order_ids()))
    cols = {
        "day": utc_date("ts"),
        "size": n_entries,
        "word": bitmap_word_index("seq"),
        "bits": bit_mask("seq"),
    }
    return order_messages.filter(isnotnull("ts")).withColumns(cols)


def merge_entry_marks(marks: DataFrame) -> DataFrame:
    """Merge ``build_entry_bitmaps`` output into one bitmap word per key and 64 sequence numbers."""
    grouped = marks.groupBy("day", *INSTRUMENT_KEY, "data_pos", "size", "word")
    return grouped.agg(bit_or("bits").alias("bits"))


def build_daily_order_sketches(
    order_messages: DataFrame, marks: DataFrame
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of orders and an entry count per provider and day.

    ``marks`` is the merged ``build_entry_bitmaps`` output for these and all earlier messages.
    """
    sketch = hll_sketch_agg(xxhash64("symbol", "order_id"), _HLL_BITS)
    n_entries = F.sum(bit_count("bits") * col("size").cast("bigint")).alias("n_entries")
    sketches = (
        order_messages.filter(isnotnull("ts"))
        .withColumn("order_id", explode(_order_ids()))
        .filter(isnotnull("order_id"))
        .groupBy("provider", utc_date("ts").alias("day"))
        .agg(sketch.alias("sketch"))
    )
    return (
        marks.groupBy("provider", "day")
        .agg(n_entries)
        .join(sketches, ["provider", "day"])
    )


def _order_ids() -> Column:
    return concat("bids.order_id", "asks.order_id")


def merge_order_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from possibly overlapping runs into one row per provider and day.

    The sketches are unioned. Entry counts are cumulative across runs, so the maximum is used.
    """
    return sketches.groupBy("provider", "day").agg(
        F.max("n_entries").alias("n_entries"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_daily_orders(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct orders from ``build_daily_order_sketches`` output."""
    cumulative_window = Window.partitionBy("provider").orderBy("day")
    return sketches.select(
        "provider",
        "day",
        "n_entries",
        hll_sketch_estimate("sketch").alias("orders_on_day"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "orders_to_date"
        ),
    )


def estimate_orders_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct orders per provider in a date range from ``build_daily_order_sketches``."""
    return (
        sketches.filter(col("day").between(first_day, last_day))
        .groupBy("provider")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_orders"))
    )


def find_heavy_hitter_levels(
    book_messages: DataFrame, share: float = 0.01
) -> DataFrame:
    """Find the price levels that account for more than ``share`` of a book's update entries.

    Counts are never underestimated, so there are no false negatives.
    """
    if not 0 < share < 1:
        raise ValueError(f"share must lie between 0 and 1, got {share}")
    max_tracked = lit(math.ceil(_TRACKED_PER_SHARE / share))
    prices = [col(f"{side}.price").alias(side) for side in ("bids", "asks")]
    updates = book_messages.filter(~is_snapshot()).select(*MESSAGE_ROW_KEY, *prices)
    without_negative_zero = col("entry") + 0.0
    side_stats = (
        explode_sides(updates.dropDuplicates(MESSAGE_ROW_KEY))
        .filter(is_finite("entry"))
        .groupBy(*INSTRUMENT_KEY, "side")
        .agg(
            count("*").alias("n_on_side"),
            call_function(
                "approx_top_k", without_negative_zero, max_tracked, max_tracked
            ).alias("top"),
        )
    )
    instrument_window = Window.partitionBy(*INSTRUMENT_KEY)
    return (
        side_stats.withColumn("n_entries", F.sum("n_on_side").over(instrument_window))
        .select("*", inline("top").alias("price", "est_updates"))
        .filter(col("est_updates") > share * col("n_entries"))
        .select(*INSTRUMENT_KEY, "side", "price", "n_entries", "est_updates")
    )
