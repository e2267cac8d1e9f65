"""Small fuzzed input tables. All content, including the corrupted text, is synthetic.

Values are drawn from short lists so that ties and boundary values are common. The data is skewed:
one hot instrument accounts for over a third of each table. Only the table invariants are
preserved: key columns are non-null, and rows with the same key are exact duplicates.
"""

import json
import math
import random
import struct
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from tapeworks.schemas import FEED_TYPES, MODES, SCHEDULES
from tests.support.tables import capability, config

HOT_INSTRUMENT = ("north", "AAA/ZUD")
PROVIDERS = ["north", "brimtally", "east", "Unlisted"]
SYMBOLS = [
    "AAA/ZUD",
    "B_B/ZUD",
    "AAA/B_B",
    "C.c/AAA",
    "ZUD/é",
    "X/Y",
    "A/A",
    "no slash%=",
    "",
]
INVALID_NUMBERS = [None, math.nan, math.inf, -math.inf]

_STORED_FROM = datetime(2025, 3, 26, 23, tzinfo=timezone.utc)
_LANDED_FROM = datetime(2025, 3, 29, 23, tzinfo=timezone.utc)
_PRE_EPOCH_TS = datetime(1969, 12, 31, 23, 59, 59, 999_500, tzinfo=timezone.utc)
_TICK_FIELDS = (
    "ask ask_qty bid bid_qty change change_pct high last low volume vwap".split()
)


class _FuzzRandom(random.Random):
    def rarely(
        self, default: object, *alternatives: object, chance: float = 0.06
    ) -> object:
        return self.choice(alternatives) if self.random() < chance else default

    def instrument(self) -> tuple[str, str]:
        return self.rarely(
            HOT_INSTRUMENT, (self.choice(PROVIDERS), self.choice(SYMBOLS)), chance=0.6
        )

    def moment(self, start: datetime) -> datetime:
        hours = self.choice([0, 1, 1, 24, 25, 49, 61, self.randrange(72)])
        seconds = self.choice(
            [0, 0, 10, 20, 60, 120, 300, 1800, 3590, self.randrange(3600)]
        )
        return start + timedelta(
            hours=hours, seconds=seconds, microseconds=self.rarely(0, -1, 1)
        )

    def price(self) -> float:
        return self.choice([99.5, 100.0, 100.5, 101.25, self.randrange(180, 230) / 2])

    def qty(self) -> float:
        return self.rarely(
            self.choice([0.1, 0.2, 1.0, 7.5, 25.0]), 0.0, -1.0, chance=0.3
        )

    def landed(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order, with some duplicated and one repeated many times."""
        rows = rows + self.sample(rows, len(rows) // 20) + rows[:1] * 30
        return self.sample(rows, len(rows))


def _random_stored_rows(
    dice: _FuzzRandom, count: int, make_values: Callable[[_FuzzRandom], dict]
) -> list[dict]:
    rows = []
    for seq in dice.sample(range(-100, 2 * count), count):
        provider, symbol = dice.instrument()
        ts = dice.rarely(dice.moment(_STORED_FROM), None, _PRE_EPOCH_TS)
        for data_pos in range(dice.rarely(1, 2, 3, chance=0.2)):
            header = {
                "provider": provider,
                "symbol": symbol,
                "seq": seq,
                "data_pos": data_pos,
            }
            msg_type = dice.rarely("update", "snapshot", "Snapshot", None, chance=0.08)
            rows.append({**header, "msg_type": msg_type, "ts": ts, **make_values(dice)})
    return dice.landed(rows)


def _random_trade(dice: _FuzzRandom) -> dict:
    return {
        "price": dice.rarely(dice.price(), 0.0, 1000.0, *INVALID_NUMBERS),
        "qty": dice.rarely(dice.qty(), 1e12, 1e-9, *INVALID_NUMBERS),
    }


def _random_tick(dice: _FuzzRandom) -> dict:
    bid = dice.rarely(dice.price(), 0.0, math.nan)
    stat_columns = [
        "price_change",
        "change_pct",
        "high",
        "last_price",
        "low",
        "volume",
        "vwap",
    ]
    return {
        "bid": bid,
        "ask": bid + dice.rarely(dice.choice([0.0, 0.5, 1.0]), -0.5, math.inf),
        "bid_qty": dice.rarely(dice.choice([0.0, 1.0, 2.5]), -1.0, math.nan),
        "ask_qty": dice.choice([0.0, 1.0, 4.0]),
        **{name: dice.price() for name in stat_columns},
    }


def _random_candle(dice: _FuzzRandom) -> dict:
    low, open_price, close_price, high = sorted(dice.price() for _ in range(4))
    values = {
        "open_price": open_price,
        "high": high,
        "low": low,
        "close_price": close_price,
    }
    values["volume"] = dice.qty()
    return {
        name: dice.rarely(value, 0.0, *INVALID_NUMBERS, chance=0.02)
        for name, value in values.items()
    }


def _random_book_sides(
    dice: _FuzzRandom, make_entry: Callable[[float | None, float | None], dict]
) -> dict:
    def make_side(price_offset: int) -> list[dict | None]:
        prices = [
            dice.price() + price_offset
            for _ in range(dice.rarely(dice.randrange(4), 25))
        ]
        return [
            dice.rarely(
                make_entry(
                    dice.rarely(price, *INVALID_NUMBERS),
                    dice.rarely(dice.qty(), 1e15, *INVALID_NUMBERS),
                ),
                None,
            )
            for price in prices + dice.rarely([], [0.0], [-0.0], chance=0.02)
        ]

    return {
        "bids": make_side(-12),
        "asks": make_side(12),
        "checksum": dice.randrange(2**32),
    }


def _random_book_message(dice: _FuzzRandom) -> dict:
    return _random_book_sides(dice, lambda price, qty: {"price": price, "qty": qty})


def _random_order_message(dice: _FuzzRandom) -> dict:
    def make_order(price: float | None, qty: float | None) -> dict:
        return {
            "order_id": dice.choice(
                ["hot", f"o{dice.randrange(25)}", dice.rarely("O1", "", None)]
            ),
            "limit_price": price,
            "order_qty": qty,
            "order_ts": dice.rarely(dice.moment(_STORED_FROM), None, chance=0.3),
        }

    return _random_book_sides(dice, make_order)


def _random_timestamp_text(dice: _FuzzRandom) -> str:
    base_ts = dice.moment(_LANDED_FROM).strftime("%Y-%m-%dT%H:%M:%S")
    valid = base_ts + dice.choice(
        ["Z", "Z", ".5Z", ".123456789Z", ".250+02:00", "-00:30"]
    )
    malformed = [
        "",
        base_ts,
        f"{base_ts}Z\n",
        f"{base_ts}.Z",
        "2025-02-30T00:00:00Z",
        f"{base_ts}+24:00",
    ]
    return dice.rarely(
        valid, "1969-12-31T23:59:59.9999999Z", f"{base_ts}+23:00", *malformed
    )


def _random_element(dice: _FuzzRandom, symbol: str, feed_type: str) -> dict:
    def make_entries() -> list[dict]:
        level = {"price": dice.price(), "qty": dice.qty()}
        order = {
            "order_id": "o1",
            "limit_price": 1,
            "order_qty": 2,
            "timestamp": _random_timestamp_text(dice),
        }
        return [
            _corrupt_fields(dice, level if feed_type == "book" else order)
        ] * dice.randrange(3)

    if feed_type in ("book", "orders"):
        checksum = dice.rarely(7, -(2**63), 2**63, 1.5)
        values = {"bids": make_entries(), "asks": make_entries(), "checksum": checksum}
    elif feed_type == "ticks":
        values = {name: dice.price() for name in _TICK_FIELDS}
        values |= dice.rarely(
            {}, {"bid_qty": None, "bid_qyt": 3}, {"bid_qyt": 4}, chance=0.3
        )
    elif feed_type == "candles":
        values = {
            name: dice.price() for name in ("open", "high", "low", "close", "volume")
        }
    else:
        values = {"price": dice.price(), "qty": dice.qty()}
    extra_fields = dice.rarely(
        {}, {"note": "遅延"}, {"Price": None}, {"näh": {"p": "1", "q": "2"}}
    )
    common_fields = {
        "symbol": dice.rarely(symbol, "other/ZUD"),
        "timestamp": _random_timestamp_text(dice),
    }
    return _corrupt_fields(dice, {**common_fields, **values, **extra_fields})


def _corrupt_fields(dice: _FuzzRandom, fields: dict) -> object:
    """Occasionally drop a field, change its type, or replace the object with null or a scalar."""
    field_name = dice.choice(list(fields))
    invalid_value = (
        None
        if isinstance(fields[field_name], str)
        else dice.choice([None, "1", "", True, {}])
    )
    other_fields = {key: value for key, value in fields.items() if key != field_name}
    return dice.rarely(
        fields,
        other_fields,
        {**fields, field_name: invalid_value},
        None,
        5,
        chance=0.04,
    )


def _random_raw_message(dice: _FuzzRandom, symbol: str, feed_type: str) -> str:
    data = [
        _random_element(dice, symbol, feed_type)
        for _ in range(dice.rarely(1, 0, 2, chance=0.2))
    ]
    msg_type = dice.rarely("update", "snapshot", "Snapshot", chance=0.1)
    envelope = _corrupt_fields(
        dice, {"channel": feed_type, "type": msg_type, "data": data}
    )
    text = json.dumps(envelope, separators=(",", ":"), ensure_ascii=dice.random() < 0.5)
    price_text = dice.choice(["1.50", "-2", "0", "", "1e3", "1.", "7\n"])
    variants = [
        json.dumps(envelope, indent=1) + "\r\n",
        text.replace("snapshot", "sn\\u0061pshot"),
        text.replace('"', "'"),
        text.replace("100.5", "NaN"),
        text[: len(text) // 2],
        text + dice.choice([" x", "}", "]}", ",{}", text]),
        f"[{text}]",
        f'{{"p":"{price_text}","q":"0.25"' + dice.choice(["}", ""]),
        dice.choice(
            ['{"channel":"heartbeat"}', "", " ", "null", "\ufeff{}", '{"data":"[1]"}']
        ),
    ]
    return dice.rarely(text, *variants, chance=0.25)


def _frames(dice: _FuzzRandom, count: int) -> list[dict]:
    rows = []
    for seq in dice.sample(range(-100, count + 100), count):
        provider, symbol = dice.instrument()
        feed_type = dice.rarely(dice.choice(FEED_TYPES), "Book", chance=0.01)
        row = {"provider": provider, "symbol": symbol, "feed_type": feed_type}
        row["raw"] = dice.rarely(
            _random_raw_message(dice, symbol, feed_type), None, chance=0.02
        )
        base_row = dice.rarely(row, *rows[:5] or [row])
        frame_kind = dice.rarely("text", "ping", "error", "Text")
        recv_ts = dice.rarely(dice.moment(_LANDED_FROM), _PRE_EPOCH_TS, chance=0.01)
        rows.append(
            {**base_row, "seq": seq, "recv_ts": recv_ts, "frame_kind": frame_kind}
        )
    return dice.landed(rows)


def _random_log_lines(dice: _FuzzRandom, count: int) -> list[dict]:
    common_entries = [
        "INFO started",
        "INFO stopped",
        "WARN reconnected",
        "WARN reconnect failed",
    ]
    common_entries += [
        "WARN reconnecting attempt 2/5",
        "ERROR No frame for 197  ms",
        "ERROR Raw | a | b",
    ]
    edge_cases = [
        "WARN started",
        "INFO started\n",
        "DEBUG x",
        "WARN reconnecting attempt 1/1234567890",
    ]
    edge_cases += [
        "ERROR ",
        "ERROR started",
        "ERROR \tÉchec $1 \\ 12\nagain ",
        "INFO Raw | started",
    ]
    rows = []
    for line_no in range(1, count):
        provider, symbol = dice.instrument()
        timestamp = f"{dice.moment(_LANDED_FROM):%Y-%m-%d %H:%M:%S}"
        timestamp = dice.rarely(
            timestamp, "2025-02-30 00:00:00", "2025-03-30 24:00:00", chance=0.02
        )
        level, message = dice.rarely(
            dice.choice(common_entries), *edge_cases, chance=0.15
        ).split(" ", 1)
        feed_type = dice.rarely(dice.choice(["Book", "Book", "Ticks"]), "book")
        mode = dice.choice(["Raw | ", "Normalized | ", ""])
        line = f"[{timestamp}] [{level}] {provider} | {symbol} | {feed_type} | {mode}{message}"
        line = dice.rarely(line, "", line[:30], f" {line}", "|INFO|a|b|Book||started")
        log_id = dice.randrange(3)
        utc_offset = [0, 60, -330][log_id]
        rows.append(
            {
                "log_id": log_id,
                "line_no": line_no,
                "utc_offset_min": utc_offset,
                "line": line,
            }
        )
    return dice.landed(rows)


def _random_configs(dice: _FuzzRandom, count: int) -> list[dict]:
    def make_symbol_config() -> dict | None:
        feeds = [
            {"feed_type": dice.choice(FEED_TYPES), "mode": dice.choice(MODES)}
            for _ in range(3)
        ]
        invalid_feeds = [
            [],
            None,
            [None],
            [{"feed_type": "Book", "mode": "raw"}],
            [{"mode": "raw"}],
        ]
        symbol_config = {
            "symbol": dice.instrument()[1],
            "data": dice.rarely(feeds, *invalid_feeds),
        }
        return dice.rarely(symbol_config, None, {"data": feeds}, chance=0.02)

    return [
        config(
            config_id,
            provider=dice.rarely(dice.instrument()[0], None),
            markets=dice.rarely(
                dice.choice([[], ["crypto"], ["forex"]]), None, [None], ["bonds"]
            ),
            db_location=dice.rarely("", None, chance=0.02),
            max_reconnect_attempts=dice.rarely(5, 0, -1),
            buffer_capacity=dice.rarely(dice.choice([3, 10, 100]), 0, None, 2**40),
            buffer_swap_trigger=dice.rarely(
                dice.choice([0.0, 0.29, 0.53, 1.0]), math.nan, 2.0
            ),
            r2_bucket=dice.choice(["cold", "007", "../up", ""]),
            r2_upload_schedule=dice.rarely(dice.choice(SCHEDULES), "Weekly"),
            symbols=[make_symbol_config() for _ in range(dice.rarely(2, 0))],
        )
        for config_id in dice.sample(range(2 * count), count)
    ]


def _random_segment_files(dice: _FuzzRandom, count: int) -> list[dict]:
    rows = []
    for i in range(count):
        provider, symbol = dice.instrument()
        messages = dice.choices([b"a", "é".encode(), b"", b"{}\n"], k=dice.randrange(3))
        body = b"".join(
            struct.pack("<Q", len(message)) + message for message in messages
        )
        content = struct.pack("<Q", len(messages)) + body
        invalid_utf8 = struct.pack("<QQ", 1, 3) + b"\xed\xa0\x80"
        corrupt_contents = [
            b"",
            content[:-1],
            content + b"\0",
            b"\xff" * 8 + body,
            invalid_utf8,
        ]
        file_name = f"book_{symbol.replace('/', '')}_{dice.choice(['5', '05', '1742800000000'])}.bin"
        file_name = dice.rarely(
            file_name, f"{file_name}.tmp", f"x{file_name}", "book_A_12345678901234.bin"
        )
        path = f"disk {i}/{file_name}"
        content = dice.rarely(content, *corrupt_contents, chance=0.15)
        rows.append({"file_path": path, "provider": provider, "file_bytes": content})
    return rows


def make_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all ten input tables, keyed by table name."""
    dice = _FuzzRandom(seed)
    return {
        "frames": _frames(dice, 1500),
        "segment_files": _random_segment_files(dice, 120),
        "log_lines": _random_log_lines(dice, 700),
        "feed_configs": _random_configs(dice, 120),
        "capabilities": [
            capability("north", resolution="Second"),
            capability(
                "brimtally", feed_types=["trades", None], replay_level="CandlesOnly"
            ),
            capability("east", markets=[None], resolution="Nanosecond"),
        ],
        "trades": _random_stored_rows(dice, 800, _random_trade),
        "ticks": _random_stored_rows(dice, 1200, _random_tick),
        "book_messages": _random_stored_rows(dice, 500, _random_book_message),
        "order_messages": _random_stored_rows(dice, 500, _random_order_message),
        "candles": _random_stored_rows(dice, 600, _random_candle),
    }
