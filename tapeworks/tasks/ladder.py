"""Replay slices of level 2 messages and compute order book metrics."""

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa

Level = tuple[float, float]
# Price and quantity multipliers applied before computing a checksum.
Scales = tuple[float, float]

FILLS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["buy_qty", "buy_price", "sell_qty", "sell_price"], pa.float64()
        ),
        "is_certain": pa.bool_(),
    }
)

_IDENTITY = ["provider", "symbol", "seq", "data_pos", "ts", "checksum"]


class Ladder:
    """One side of an order book: quantities by price, with prices kept in ascending order.

    ``n_hidden`` counts levels beyond the required depth, whose prices and sizes are not stored.
    """

    def __init__(self, highest_first: bool) -> None:
        self._highest_first = highest_first
        self._sizes: dict[float, float] = {}
        self._texts: dict[float, str] = {}
        self._prices: list[float] = []
        self.n_hidden = 0

    def __len__(self) -> int:
        return len(self._prices) + self.n_hidden

    def apply(self, entries: Iterable[Level]) -> None:
        """Set or remove levels, skipping entries that lack a finite price or quantity."""
        sizes, prices = self._sizes, self._prices
        for price, qty in entries:
            if not (math.isfinite(price) and math.isfinite(qty)):
                continue
            self._texts.pop(price, None)
            if qty > 0:
                if price not in sizes:
                    insort(prices, price)
                sizes[price] = qty
            elif sizes.pop(price, None):
                del prices[bisect_left(prices, price)]

    def top(self) -> Level | tuple[None, None]:
        """Return the best price and its quantity, or ``(None, None)`` if the side is empty."""
        if not self._prices:
            return None, None
        price = self._prices[-1 if self._highest_first else 0]
        return price, self._sizes[price]

    def size(self, depth: int) -> float:
        """Return the total quantity of the best ``depth`` levels."""
        return sum(map(self._sizes.get, self._best_prices(depth)), 0.0)

    def text(self, depth: int, scales: Scales) -> str:
        """Serialize the best ``depth`` levels as checksum input."""
        prices = self._best_prices(depth)
        for price in prices:
            if price not in self._texts:
                self._texts[price] = self._spell(price, scales)
        return ",".join(map(self._texts.get, prices))

    def fill(self, qty: float, depth: int) -> tuple[float, float | None, bool]:
        """Simulate a market order for ``qty`` and return the filled quantity and average price.

        The third value is False if hidden levels beyond ``depth`` could change the result.
        """
        remaining = qty
        filled = 0.0
        cost = 0.0
        n_levels = 0
        for price in reversed(self._prices) if self._highest_first else self._prices:
            fill_qty = min(remaining, self._sizes[price])
            remaining = remaining - fill_qty
            filled = filled + fill_qty
            cost = cost + fill_qty * price
            n_levels += 1
            if remaining <= 0:
                return qty, cost / filled, n_levels <= depth or not self.n_hidden
        return filled, cost / filled if filled else None, not self.n_hidden

    def _spell(self, price: float, scales: Scales) -> str:
        return _format_scaled_level(price, self._sizes[price], scales)

    def _best_prices(self, depth: int) -> list[float]:
        return (
            self._prices[: -depth - 1 : -1]
            if self._highest_first
            else self._prices[:depth]
        )


class OrderLadder(Ladder):
    """One side of a level 3 book. A level's size is its number of orders."""

    def __init__(self, highest_first: bool) -> None:
        Ladder.__init__(self, highest_first)
        self._orders: dict[float, dict[str, float]] = {}

    def apply(self, entries: Iterable[tuple[float, float, str]]) -> None:
        """Upsert orders at their price level, removing those without a positive quantity."""
        for price, qty, order_id in entries:
            orders = self._orders.pop(price, {})
            orders[order_id] = qty
            if not qty > 0:
                del orders[order_id]
            if orders:
                self._orders[price] = orders
            Ladder.apply(self, [(price, len(orders))])

    def _spell(self, price: float, scales: Scales) -> str:
        orders = sorted(self._orders[price].items())
        return ",".join(
            f"{order_id}:{_format_scaled_level(price, qty, scales)}"
            for order_id, qty in orders
        )


def _format_scaled_level(price: float, qty: float, scales: Scales) -> str:
    return f"{price * scales[0]:z.0f}:{qty * scales[1]:z.0f}"


# Takes the bids and asks after a message, the top of the book before it, and the depth to
# inspect. Returns the values to emit, or None to skip the message.
Measure = Callable[[Ladder, Ladder, tuple, int], tuple | None]


def changed_top(
    bids: Ladder, asks: Ladder, top_before: tuple, _depth: int
) -> tuple | None:
    """Return ``(bid, bid_qty, ask, ask_qty)`` if the message changed any of them."""
    top = bids.top() + asks.top()
    return top if top != top_before else None


def best_prices(bids: Ladder, asks: Ladder, _top_before: tuple, _depth: int) -> tuple:
    """Return the highest bid and the lowest ask."""
    return bids.top()[0], asks.top()[0]


def _crossed_amount(top: tuple) -> float | None:
    bid, _, ask, _ = top
    return bid - ask if bid is not None and ask is not None and bid >= ask else None


def crossing(
    bids: Ladder, asks: Ladder, top_before: tuple, _depth: int
) -> tuple | None:
    """Return ``(overlap, was_crossed)`` if the book is crossed before or after the message."""
    overlap = _crossed_amount(bids.top() + asks.top())
    was_crossed = _crossed_amount(top_before) is not None
    return (overlap, was_crossed) if was_crossed or overlap is not None else None


def liquidity(bids: Ladder, asks: Ladder, _top_before: tuple, depth: int) -> tuple:
    """Return the best prices, level counts and sizes within ``depth``, each as bid then ask."""
    return (
        bids.top()[0],
        asks.top()[0],
        len(bids),
        len(asks),
        bids.size(depth),
        asks.size(depth),
    )


def checksum(
    bids: Ladder, asks: Ladder, _top_before: tuple, depth: int, scales: Scales
) -> tuple:
    """Compute the CRC-32 of the levels within ``depth``, asks before bids."""
    return (
        zlib.crc32(f"{asks.text(depth, scales)}|{bids.text(depth, scales)}".encode()),
    )


def _values(array: pa.Array) -> list:
    return array.to_numpy(zero_copy_only=False).tolist()


def _entry_lists(list_array: pa.ListArray) -> Iterator[list[tuple]]:
    """Yield each row's entries as tuples. Null numbers become NaN, which a ladder skips."""
    entries = zip(*map(_values, list_array.flatten().flatten()))
    return (
        list(islice(entries, count))
        for count in _values(list_array.value_lengths().fill_null(0))
    )


class _BookReplayer:
    """Replays rows sorted by book, slice and position, keeping state for one slice at a time."""

    def __init__(self) -> None:
        self._slice = self.bids = self.asks = None

    def wanted_rows(self, batch: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
        """Apply all rows, yielding the index and previous top of book after each ``wanted`` row."""
        ladder_cls = (
            OrderLadder if "order_id" in batch["bids"].type.value_type.names else Ladder
        )
        slice_keys = zip(
            *[_values(batch[name]) for name in ("provider", "symbol", "slice")]
        )
        control_columns = [
            _values(batch[name])
            for name in ("clears", "wanted", "more_bids", "more_asks")
        ]
        rows = zip(
            slice_keys,
            _entry_lists(batch["bids"]),
            _entry_lists(batch["asks"]),
            *control_columns,
        )
        for index, row in enumerate(rows):
            (
                slice_key,
                new_bids,
                new_asks,
                clears_book,
                should_emit,
                hidden_bid_delta,
                hidden_ask_delta,
            ) = row
            if slice_key != self._slice:
                self._slice, self.bids, self.asks = (
                    slice_key,
                    ladder_cls(True),
                    ladder_cls(False),
                )
            top_before = self.bids.top() + self.asks.top() if should_emit else ()
            if clears_book:
                self.bids, self.asks = ladder_cls(True), ladder_cls(False)
            self.bids.apply(new_bids)
            self.asks.apply(new_asks)
            self.bids.n_hidden += hidden_bid_delta
            self.asks.n_hidden += hidden_ask_delta
            if should_emit:
                yield index, top_before


def _append_result_columns(
    batch: pa.RecordBatch, results: dict[int, tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    if results:
        values = map(pa.array, zip(*results.values()), schema.types)
        columns = [*batch.take(list(results)).columns, *values]
        yield pa.record_batch(columns, [*batch.column_names, *schema.names])


def replay_slices(
    batches: Iterable[pa.RecordBatch], measure: Measure, depth: int, measured: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Replay the messages and evaluate ``measure`` after each one flagged as ``wanted``."""
    book = _BookReplayer()
    for batch in batches:
        results = {
            index: result
            for index, top_before in book.wanted_rows(batch)
            if (result := measure(book.bids, book.asks, top_before, depth))
        }
        yield from _append_result_columns(batch.select(_IDENTITY), results, measured)


def fill_orders(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Simulate buying and selling the ``qty`` of each ``order`` interleaved with the messages."""
    book = _BookReplayer()
    for batch in batches:
        quantities = _values(batch["order"].field("qty"))
        results = {}
        for index, _ in book.wanted_rows(batch):
            *buy, buy_is_certain = book.asks.fill(quantities[index], depth)
            *sell, sell_is_certain = book.bids.fill(quantities[index], depth)
            results[index] = (*buy, *sell, buy_is_certain and sell_is_certain)
        yield from _append_result_columns(
            batch.select([*_IDENTITY[:4], "order"]), results, FILLS_SCHEMA
        )
