"""Reconstruct level 3 order book history per order, without replaying entire books.

An entry is valid until the order's next entry or the book's next snapshot, whichever comes first.
Two scans find the end of each validity interval, and all outputs derive from those intervals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tapeworks.functions.logic import let
from tapeworks.functions.numbers import split_by_magnitude
from tapeworks.functions.times import micros_between
from tapeworks.operators.entries import is_snapshot, is_usable_order
from tapeworks.scaling.rows import union_all
from tapeworks.scaling.running import (
    FrameBounds,
    following,
    latest,
    lowest,
    previous,
    total,
)
from tapeworks.scaling.slices import Slices, scan_derived, deduplicate_and_scan
from tapeworks.schemas import ARRIVAL_ORDER, INSTRUMENT_KEY, MESSAGE_ROW_KEY

_ORDER_KEY = [*INSTRUMENT_KEY, "order_id"]
_LEVEL_KEY = [*INSTRUMENT_KEY, "side", "price"]


def _final_entries() -> Column:
    """Return a message's last valid entry for each order, as ``order_id, entry_no, state``."""

    def normalize_entry(entry: Column, entry_no: Column) -> Column:
        side = when(entry_no < size("bids"), "bid").otherwise("ask")
        state = struct(
            side.alias("side"),
            entry["limit_price"].alias("price"),
            entry["order_qty"].alias("qty"),
        )
        normalized = struct(
            entry["order_id"].alias("order_id"),
            entry_no.alias("entry_no"),
            when(entry["order_qty"] > 0, state).alias("state"),
        )
        return when(is_usable_order(entry), normalized)

    def keep_last_per_order(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda x, i: ~x["order_id"].eqNullSafe(get(entries, i + 1)["order_id"]),
        )

    entries = array_compact(transform(concat("bids", "asks"), normalize_entry))
    return let(sort_array(entries), keep_last_per_order)


def _build_resting_intervals(messages: DataFrame) -> tuple[DataFrame, Slices]:
    """Return one row per entry that leaves an order resting, and the slices partitioning the rows.

    The order rests in ``state`` from message ``since`` to message ``until``, which is null if it
    is still resting. ``state_before`` and ``state_after`` are its states just before and after
    that interval, or null if it is not in the book.
    """
    message = struct(*ARRIVAL_ORDER, "ts", is_snapshot().alias("is_snapshot"))
    next_snapshot = lowest(when(is_snapshot(), message), FrameBounds.AFTER)
    entries = deduplicate_and_scan(
        messages, INSTRUMENT_KEY, ARRIVAL_ORDER, reset=next_snapshot
    ).select(
        *MESSAGE_ROW_KEY, message.alias("since"), "reset", inline(_final_entries())
    )
    order_ids = explode(concat("bids.order_id", "asks.order_id")).alias("order_id")
    order_slices = Slices(
        messages.select(*MESSAGE_ROW_KEY, order_ids).dropna(), _ORDER_KEY, ARRIVAL_ORDER
    )

    def is_at_or_before(entry_col: str, reset_col: str) -> Column:
        return isnull(reset_col) | (col(entry_col) <= col(reset_col))

    intervals = (
        order_slices.scan(
            entries, prior=previous("state", "reset"), next=following("state", "since")
        )
        .filter(isnotnull("state"))
        .withColumns(
            {
                "until": least("next.since", "reset"),
                "state_before": when(
                    is_at_or_before("since", "prior.reset"), col("prior.state")
                ),
                "state_after": when(
                    is_at_or_before("next.since", "reset"), col("next.state")
                ),
            }
        )
    )
    return intervals, order_slices


def _compute_level_totals(messages: DataFrame) -> DataFrame:
    """Compute a price level's order count and quantity after each message that changes it."""
    intervals, _ = _build_resting_intervals(messages)

    def build_delta(message_col: str, adjacent_state_col: str, sign: int) -> Column:
        has_changed = ~col("state").eqNullSafe(col(adjacent_state_col))
        return when(has_changed, col(message_col).withField("sign", lit(sign)))

    deltas = array(
        build_delta("since", "state_before", 1), build_delta("until", "state_after", -1)
    )
    qty_parts = {f"part_{i}": part for i, part in enumerate(split_by_magnitude("qty"))}
    changes = (
        intervals.select(*INSTRUMENT_KEY, "state.*", inline(deltas))
        .filter(isnotnull("sign"))
        .groupBy(*_LEVEL_KEY, *ARRIVAL_ORDER, "ts", "is_snapshot")
        .agg(
            F.sum("sign").alias("added"),
            *[
                F.sum(col("sign") * part).alias(name)
                for name, part in qty_parts.items()
            ],
        )
    )
    running_sums = {f"total_{name}": total(name) for name in qty_parts}
    levels = scan_derived(
        changes, _LEVEL_KEY, ARRIVAL_ORDER, n_orders=total("added"), **running_sums
    )
    qty = when(col("n_orders") > 0, sum(map(col, running_sums))).otherwise(0.0)
    return levels.withColumn("qty", qty)


def derive_level_updates(messages: DataFrame) -> DataFrame:
    """Derive level 2 updates from an order feed, with one row per message and changed price level.

    A level changes when an order is added, removed or resized. ``n_orders`` and ``qty`` are the
    resting totals after the message, and are 0 for a level that was emptied.
    """
    levels = _compute_level_totals(messages)
    return levels.select(*MESSAGE_ROW_KEY, "side", "price", "ts", "n_orders", "qty")


def as_placements(messages: DataFrame) -> DataFrame:
    """Rewrite level 3 messages so they can be replayed per price level, like level 2 messages.

    Entries are ``(price, qty, order_id)``. An order that is moved or removed gets an entry with a
    qty of 0 at its previous side and price, unless a snapshot already clears it.
    """
    intervals, _ = _build_resting_intervals(messages)

    def get_level(state_col: str) -> Column:
        return struct(f"{state_col}.side", f"{state_col}.price")

    needs_removal = ~col("until.is_snapshot") & (
        get_level("state") != get_level("state_after")
    )
    updates = array(
        col("since").withField("qty", col("state.qty")),
        when(needs_removal, col("until").withField("qty", lit(0.0))),
    )
    entries = intervals.select(
        *_ORDER_KEY, "state.side", "state.price", inline(updates)
    )
    entry = struct("price", "qty", "order_id")
    bids, asks = (
        collect_list(when(col("side") == side, entry)) for side in ("bid", "ask")
    )
    return (
        union_all([messages.drop("bids", "asks"), entries.filter(isnotnull("qty"))])
        .groupBy(*MESSAGE_ROW_KEY)
        .agg(
            F.max("msg_type").alias("msg_type"),
            F.max("ts").alias("ts"),
            bids.alias("bids"),
            asks.alias("asks"),
            F.max("checksum").alias("checksum"),
        )
    )


def compute_order_lifecycles(messages: DataFrame) -> DataFrame:
    """Return one row per continuous period an order is in the book, with start and end details.

    The book is evaluated only after complete messages, so a snapshot that lists an order continues
    its lifecycle, and an ID that reappears starts a new one. ``ended_by`` is ``update``,
    ``snapshot`` or ``open``. ``lifetime_us`` uses provider timestamps and may be negative.
    """
    intervals, order_slices = _build_resting_intervals(messages)
    lifecycle_start = latest(when(isnull("state_before"), struct("since", "state")))
    ended_by = (
        when(isnull("until"), "open")
        .when(col("until.is_snapshot"), "snapshot")
        .otherwise("update")
    )
    return (
        order_slices.scan(intervals, first=lifecycle_start)
        .filter(isnull("state_after"))
        .select(
            *_ORDER_KEY,
            col("first.since.seq").alias("start_seq"),
            col("first.since.data_pos").alias("start_pos"),
            col("first.since.ts").alias("start_ts"),
            "first.state.side",
            col("first.state.price").alias("first_price"),
            col("first.state.qty").alias("first_qty"),
            col("state.qty").alias("last_qty"),
            ended_by.alias("ended_by"),
            col("until.ts").alias("end_ts"),
            micros_between("first.since.ts", "until.ts").alias("lifetime_us"),
        )
    )
