"""Parse trades from FIX market data messages: ``tag=value`` fields terminated by SOH (0x01)."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime

_ENVELOPE = re.compile(
    r"(8=FIX[^\x01]*\x019=(\d{1,9})\x01(.*\x01))10=(\d{3})\x01", re.S | re.A
)
# Tags read from incremental refresh messages, and the MDEntryType value for a trade.
_ACTION = 279
_ENTRY_TYPE = 269
_SYMBOL = 55
_PRICE = 270
_SIZE = 271
_DATE = 272
_TIME = 273
_TRADE_ENTRY_TYPE = "2"


class FixTrades:
    """A UDTF that yields a message's trades, or a single row with the rejection reason."""

    def eval(self, raw: str) -> Iterator[tuple]:
        try:
            yield from _parse_trades(_extract_body(raw))
        except _MalformedMessageError as error:
            yield None, None, None, None, None, str(error)


class _MalformedMessageError(Exception):
    """Raised when a message is invalid and must be rejected entirely."""


def _extract_body(raw: str) -> str:
    if not (envelope := _ENVELOPE.fullmatch(raw)):
        raise _MalformedMessageError("malformed")
    checksum_input, length, body, checksum = envelope.groups()
    if len(body.encode()) != int(length) or sum(checksum_input.encode()) % 256 != int(
        checksum
    ):
        raise _MalformedMessageError("bad_checksum")
    return body


def _parse_trades(body: str) -> list[tuple]:
    trades = []
    try:
        for position, entry in enumerate(body.split(f"\x01{_ACTION}=")[1:]):
            pairs = (
                field.split("=", 1) for field in entry.rstrip("\x01").split("\x01")[1:]
            )
            fields = {int(tag): value for tag, value in pairs}
            if fields[_ENTRY_TYPE] == _TRADE_ENTRY_TYPE:
                ts = datetime.fromisoformat(f"{fields[_DATE]}T{fields[_TIME]}")
                price_and_size = float(fields[_PRICE]), float(fields[_SIZE])
                trades.append(
                    (
                        position,
                        fields[_SYMBOL],
                        ts.replace(tzinfo=UTC),
                        *price_and_size,
                        None,
                    )
                )
    except KeyError:
        raise _MalformedMessageError("missing_field") from None
    except ValueError:
        raise _MalformedMessageError("malformed") from None
    return trades
