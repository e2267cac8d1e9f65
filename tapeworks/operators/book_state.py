"""Compute order book state from a set of messages by aggregation instead of replay.

Only the latest entry for each level or order matters, unless a later snapshot supersedes it. This
holds for out-of-order and duplicate messages too, so streaming queries use the same logic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from tapeworks.operators.entries import (
    explode_sides,
    is_snapshot,
    is_usable_level,
    is_usable_order,
)
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import union_all
from tapeworks.schemas import ARRIVAL_ORDER, INSTRUMENT_KEY


@dataclass(frozen=True)
class BookKind:
    """A level 2 or level 3 book type, defined by the key and value columns of its entries.

    ``book`` lists the key columns that identify a book.
    """

    identity: Sequence[str]
    details: Sequence[str]
    quantity: str
    is_usable: Callable[[Column], Column]
    book: Sequence[str] = tuple(INSTRUMENT_KEY)

    def resting(self, messages: DataFrame) -> DataFrame:
        """Return the items resting after all messages, each with the ``last_seq`` that set it."""
        current_messages = self._since_last(messages, messages.filter(is_snapshot()))
        return self.still_resting(self._last_per_item(self._entries(current_messages)))

    def changes(self, messages: DataFrame, *extra_columns: str) -> DataFrame:
        """Return one change record per entry, plus one with a null item key per snapshot."""
        snapshots = messages.filter(is_snapshot()).select(
            *self.book, *ARRIVAL_ORDER, *extra_columns
        )
        return union_all([self._entries(messages, *extra_columns), snapshots])

    def merge_changes(self, changes: DataFrame) -> DataFrame:
        """Compact changes to each book's latest snapshot and each item's latest entry since.

        Deletes are kept as tombstones so that a late-arriving older entry cannot restore the item.
        """
        return self._last_per_item(
            self._since_last(changes, changes.filter(isnull("entry_no")))
        )

    def still_resting(self, changes: DataFrame) -> DataFrame:
        """Return the resting items in merged changes, each with the ``last_seq`` that set it."""
        return changes.filter(col(self.quantity) > 0).select(
            *self.book, *self.identity, *self.details, col("seq").alias("last_seq")
        )

    def _since_last(self, df: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Return each book's rows from its latest snapshot onward, or all rows if it has none."""
        position = struct(*ARRIVAL_ORDER)
        latest_snapshots = Lookup(
            snapshots.groupBy(*self.book).agg(F.max(position).alias("_reset")),
            self.book,
        )
        is_current = col("_reset").isNull() | (position >= col("_reset"))
        return latest_snapshots.join(df, "left").filter(is_current).select(*df.columns)

    def _entries(self, messages: DataFrame, *extra_columns: str) -> DataFrame:
        entries = explode_sides(messages).filter(self.is_usable(col("entry")))
        return entries.select(
            *self.book, *ARRIVAL_ORDER, "entry_no", "side", "entry.*", *extra_columns
        )

    def _last_per_item(self, entries: DataFrame) -> DataFrame:
        latest_entry = F.max(struct(*ARRIVAL_ORDER, "entry_no", *self.details))
        keys = [*self.book, *self.identity]
        return (
            entries.groupBy(*keys)
            .agg(latest_entry.alias("last"))
            .select(*keys, "last.*")
        )


LEVELS = BookKind(["side", "price"], ["qty"], "qty", is_usable_level)
ORDERS = BookKind(
    ["order_id"],
    ["side", "limit_price", "order_qty", "order_ts"],
    "order_qty",
    is_usable_order,
)
