"""Brute-force reference implementations of the order book jobs.

Each book is replayed sequentially, keeping a full copy of its state after every message.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta
from itertools import groupby


def _parse_level_update(side: str, entry: dict) -> tuple[object, float, float]:
    return (side, entry["price"]), entry["price"], entry["qty"]


def _parse_order_update(_side: str, entry: dict) -> tuple[object, float, float]:
    return entry["order_id"], entry["limit_price"], entry["order_qty"]


def _record_key(row: dict) -> tuple:
    return row["provider"], row["symbol"], row["seq"], row["data_pos"]


def _replay_steps(rows: list[dict]) -> Iterator[tuple[dict, dict, dict]]:
    after = {}
    for row in rows:
        before = after
        after = {} if row["msg_type"] == "snapshot" else dict(after)
        for side in ("bid", "ask"):
            for entry in filter(None, row[f"{side}s"]):
                parse_update = (
                    _parse_order_update if "order_id" in entry else _parse_level_update
                )
                key, price, qty = parse_update(side, entry)
                if None in (key, price, qty) or not (
                    math.isfinite(price) and math.isfinite(qty)
                ):
                    continue
                after[key] = side, price, qty
                if qty <= 0:
                    del after[key]
        yield row, before, after


def books(rows: list[dict]) -> Iterator[list[tuple[dict, dict, dict]]]:
    """Deduplicate messages and yield a list of ``(message, before, after)`` steps per book.

    ``before`` and ``after`` map each resting level or order to ``(side, price, qty)``.
    """
    deduplicated = sorted(
        {_record_key(row): row for row in rows}.values(), key=_record_key
    )
    for _, messages in groupby(deduplicated, key=lambda row: _record_key(row)[:2]):
        yield list(_replay_steps(list(messages)))


def ladder(book: dict, side: str) -> list[tuple[float, float]]:
    """Return the aggregated ``(price, qty)`` levels for one side, best price first."""
    sizes_by_price = defaultdict(list)
    for entry_side, price, qty in book.values():
        if entry_side == side:
            sizes_by_price[price].append(qty)
    return sorted(
        ((price, math.fsum(qty)) for price, qty in sizes_by_price.items()),
        reverse=side == "bid",
    )


def _top_of_book(book: dict) -> tuple:
    bids, asks = ((ladder(book, side) or [(None, None)]) for side in ("bid", "ask"))
    return *bids[0], *asks[0]


def top_of_book_changes(rows: list[dict]) -> Iterator[tuple]:
    for steps in books(rows):
        for row, before, after in steps:
            if _top_of_book(before) != _top_of_book(after):
                yield *_record_key(row), row["ts"], *_top_of_book(after)


def crossed_book_episodes(rows: list[dict]) -> Iterator[tuple]:
    for steps in books(rows):
        episode = []
        for row, _, after in [*steps, ({"seq": None, "ts": None}, {}, {})]:
            bid, _, ask, _ = _top_of_book(after)
            if bid is not None and ask is not None and bid >= ask:
                episode.append((row, bid - ask))
            elif episode:
                first_row = episode[0][0]
                max_overlap = max(overlap for _, overlap in episode)
                yield *_record_key(first_row), first_row["ts"], len(
                    episode
                ), max_overlap, row["seq"], row["ts"]
                episode = []


def book_liquidity_hourly(rows: list[dict]) -> Iterator[tuple]:
    closing_books = {
        (
            *_record_key(row)[:2],
            row["ts"].replace(minute=0, second=0, microsecond=0),
        ): after
        for steps in books(rows)
        for row, _, after in steps
        if row["ts"]
    }
    for key, book in closing_books.items():
        bids, asks = ladder(book, "bid"), ladder(book, "ask")
        depths = [sum(qty for _, qty in side[:10]) for side in (bids, asks)]
        bid_share = depths[0] / sum(depths) if sum(depths) else None
        yield *key, *_top_of_book(book)[::2], len(bids), len(asks), *depths, bid_share


def snapshot_drift(rows: list[dict]) -> Iterator[tuple]:
    for steps in books(rows):
        for row, before, after in steps[1:]:
            if row["msg_type"] == "snapshot":
                n_common = len(before.keys() & after.keys())
                n_unchanged = len(before.items() & after.items())
                counts = (
                    n_unchanged,
                    n_common - n_unchanged,
                    len(after) - n_common,
                    len(before) - n_common,
                )
                yield *_record_key(row), row["ts"], *counts


def book_from_orders(rows: list[dict]) -> Iterator[tuple]:
    for steps in books(rows):
        for row, before, after in steps:
            for level in {order[:2] for _, order in before.items() ^ after.items()}:
                sizes = [order[2] for order in after.values() if order[:2] == level]
                yield *_record_key(row), *level, row["ts"], len(sizes), math.fsum(sizes)


def order_lifetimes(rows: list[dict]) -> Iterator[tuple]:
    for steps in books(rows):
        placements = {}
        for row, before, after in [*steps, (None, steps[-1][2], {})]:
            for order_id in after.keys() - before.keys():
                placements[order_id] = row, after[order_id]
            for order_id in before.keys() - after.keys():
                first_row, initial_state = placements[order_id]
                start_ts = first_row["ts"]
                end_ts = row and row["ts"]
                ended_by = "open" if not row else "snapshot"
                if row and row["msg_type"] != "snapshot":
                    ended_by = "update"
                lifetime_us = (
                    start_ts
                    and end_ts
                    and (end_ts - start_ts) // timedelta(microseconds=1)
                )
                provider, symbol, *position = _record_key(first_row)
                end_fields = before[order_id][2], ended_by, end_ts, lifetime_us
                yield provider, symbol, order_id, *position, start_ts, *initial_state, *end_fields


def _simulate_fill(
    levels: list[tuple[float, float]], qty: float
) -> tuple[float, float | None]:
    filled_qty = cost = 0.0
    for price, size in levels:
        level_fill = min(size, max(0.0, qty - filled_qty))
        filled_qty = filled_qty + level_fill
        cost = cost + level_fill * price
    return filled_qty, cost / filled_qty if filled_qty else None


def market_fills(trades: list[dict], rows: list[dict]) -> Iterator[tuple]:
    states_by_instrument = {
        _record_key(steps[0][0])[:2]: [
            (row["ts"], row["seq"], row["data_pos"], after)
            for row, _, after in steps
            if row["ts"]
        ]
        for steps in books(rows)
    }
    for key, trade in {_record_key(trade): trade for trade in trades}.items():
        ts, price, qty = trade["ts"], trade["price"], trade["qty"]
        if ts and all(value and 0 < value < math.inf for value in (price, qty)):
            prior_states = [
                state
                for state in states_by_instrument.get(key[:2], [])
                if state[0] <= ts
            ]
            _, seq, _, book = max(prior_states, default=(None, None, None, {}))
            buy_fill, sell_fill = (
                _simulate_fill(ladder(book, side), qty) for side in ("ask", "bid")
            )
            yield *key, ts, price, qty, seq, *buy_fill, *sell_fill
