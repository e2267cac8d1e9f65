"""Top price levels of reconstructed order books, at the subscription depths providers support."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from tapeworks.operators.book_state import LEVELS, ORDERS
from tapeworks.operators.entries import price_priority_key
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import top_n_per_key
from tapeworks.scaling.running import row_count, total
from tapeworks.scaling.slices import Slices
from tapeworks.schemas import INSTRUMENT_KEY
from tapeworks.session import checkpoint

# Supported depths, in price levels per side, for level 2 and level 3 feeds.
BOOK_DEPTHS = (10, 25, 100, 500, 1000)
ORDER_DEPTHS = (10, 100, 1000)
DEFAULT_DEPTH = 100

_SIDE_KEY = [*INSTRUMENT_KEY, "side"]
_QUEUE_KEY = [*_SIDE_KEY, "limit_price"]


def _validate_depth(depth: int, allowed: Sequence[int]) -> None:
    if depth not in allowed:
        raise ValueError(f"depth must be one of {allowed}, got {depth}")


def get_top_levels(book_messages: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Return the top ``depth`` levels per side of the final book, with cumulative quantity."""
    _validate_depth(depth, BOOK_DEPTHS)
    top_levels = top_n_per_key(
        LEVELS.resting(book_messages),
        _SIDE_KEY,
        [price_priority_key()],
        depth,
        "depth_rank",
    )
    cum_qty = F.sum("qty").over(Window.partitionBy(*_SIDE_KEY).orderBy("depth_rank"))
    return top_levels.select(
        *_SIDE_KEY, "depth_rank", "price", "qty", cum_qty.alias("cum_qty")
    )


def get_top_orders(order_messages: DataFrame, depth: int = DEFAULT_DEPTH) -> DataFrame:
    """Return all orders at the top ``depth`` price levels per side, with their queue positions.

    Each queue is sorted by ``order_ts`` (nulls last), then by ``order_id``.
    """
    _validate_depth(depth, ORDER_DEPTHS)
    orders = checkpoint(ORDERS.resting(order_messages)).withColumn(
        "untimed", isnull("order_ts")
    )
    price_levels = orders.select(*_QUEUE_KEY).distinct()
    top_levels = top_n_per_key(
        price_levels,
        _SIDE_KEY,
        [price_priority_key("limit_price")],
        depth,
        "depth_rank",
    )
    top_orders = Lookup(top_levels, _QUEUE_KEY).join(orders, spread_by="order_id")
    queue_slices = Slices(orders, _QUEUE_KEY, ["untimed", "order_ts", "order_id"])
    return queue_slices.scan(
        top_orders, queue_pos=row_count(), cum_qty=total("order_qty")
    ).select(
        *INSTRUMENT_KEY,
        "order_id",
        "side",
        "limit_price",
        "order_qty",
        "depth_rank",
        "queue_pos",
        "cum_qty",
    )
