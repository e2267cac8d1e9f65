"""Bid and ask entries in level 2 and level 3 messages, and the rules for applying them.

Messages are applied in ``(seq, data_pos)`` order. Within a message, bids precede asks, each in array
order. A snapshot first clears the book. An entry sets an absolute quantity, and 0 or less removes its
level or order. Entries without a finite price and quantity, or a level 3 order ID, are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, posexplode, size, when

from tapeworks.functions.numbers import is_finite


def is_snapshot() -> Column:
    """Return whether a message replaces the book. Any other type, including null, is an update."""
    return col("msg_type").eqNullSafe("snapshot")


def is_usable_level(entry: Column) -> Column:
    """Return whether a level 2 entry is valid for replay."""
    return is_finite(entry["price"]) & is_finite(entry["qty"])


def is_usable_order(entry: Column) -> Column:
    """Return whether a level 3 entry is valid for replay."""
    has_finite_values = is_finite(entry["limit_price"]) & is_finite(entry["order_qty"])
    return entry["order_id"].isNotNull() & has_finite_values


def price_priority_key(price_column: str = "price") -> Column:
    """Return a sort key that orders bids by descending price and asks by ascending price."""
    return when(col("side") == "bid", -col(price_column)).otherwise(col(price_column))


def explode_sides(messages: DataFrame) -> DataFrame:
    """Explode ``bids`` and ``asks`` into one row per ``entry``.

    ``level_pos`` is the entry's index within its ``side``, and ``entry_no`` is its index within
    the whole message. Both are zero-based.
    """
    entry_no = col("entry_no")
    n_bids = col("_n_bids")
    return (
        messages.withColumn("_n_bids", size("bids"))
        .select("*", posexplode(concat("bids", "asks")).alias("entry_no", "entry"))
        .withColumns(
            {
                "side": when(entry_no < n_bids, "bid").otherwise("ask"),
                "level_pos": when(entry_no < n_bids, entry_no).otherwise(
                    entry_no - n_bids
                ),
            }
        )
        .drop("bids", "asks", "_n_bids")
    )
