"""Provider extension point: build a unified price table from user-registered normalizers."""

from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, udtf

from tapeworks.operators.decode import decode, is_compact_record
from tapeworks.scaling.rows import union_all

# Maps messages of a single feed type, from one or more providers, to rows of PRICE_SCHEMA.
Normalizer = Callable[[DataFrame], DataFrame]

PRICE_SCHEMA = """
    provider string, feed_symbol string, feed_type string, seq bigint, data_pos int,
    symbol string, ts timestamp, price double, qty double
"""
_DECODED_SCHEMA = """
    data_pos int, symbol string, ts timestamp, price double, qty double, reason string
"""


def enveloped_trades(messages: DataFrame) -> DataFrame:
    """Normalize trades sent in the envelope format."""
    return decode(messages, "trades").filter(~is_compact_record())


def compact_trades(messages: DataFrame) -> DataFrame:
    """Normalize trades sent in the compact format."""
    return decode(messages, "trades").filter(is_compact_record())


def tick_last_prices(messages: DataFrame) -> DataFrame:
    """Normalize ticks, which have a last price but no quantity."""
    return decode(messages, "ticks").withColumns(
        {"price": col("last_price"), "qty": lit(None)}
    )


class UdtfNormalizer:
    """A normalizer backed by a Python UDTF, for formats that Spark cannot parse natively.

    The decoder's ``eval(raw)`` yields ``(data_pos, symbol, ts, price, qty, reason)``: one row per
    record, or a single row with the rejection reason. Rows are transferred in Arrow batches. The
    UDTF is registered under the decoder's class name, e.g. ``FROM messages, LATERAL FixTrades(raw)``.
    """

    def __init__(self, decoder: type) -> None:
        self.name = decoder.__name__
        self._function = udtf(decoder, returnType=_DECODED_SCHEMA, useArrow=True)

    def __call__(self, messages: DataFrame) -> DataFrame:
        return self.check(messages).filter(isnull("reason"))

    def check(self, messages: DataFrame) -> DataFrame:
        """Return the decoded records, plus rejected messages with their ``reason`` and ``raw``."""
        messages.sparkSession.udtf.register(self.name, self._function)
        query = f"""
            SELECT
                provider, m.symbol AS feed_symbol, feed_type, seq, recv_ts, decoded.*,
                if(reason IS NULL, NULL, raw) AS raw
            FROM {{messages}} AS m, LATERAL {self.name}(m.raw) AS decoded
        """
        return messages.sparkSession.sql(query, messages=messages)


def normalize(
    messages: DataFrame, normalizers: Mapping[tuple[str, str], Normalizer]
) -> DataFrame:
    """Apply the normalizer registered for each message's ``(provider, feed_type)``.

    Messages without a normalizer are dropped. ``feed_type`` is populated here, and extra columns
    are ignored. Providers that share a normalizer share a scan, so the query plan grows with the
    number of formats rather than the number of providers.
    """
    provider_groups = defaultdict(list)
    for (provider, feed_type), normalizer in normalizers.items():
        provider_groups[feed_type, normalizer].append(provider)

    empty_df = messages.sparkSession.createDataFrame([], PRICE_SCHEMA).limit(0)
    tables = [empty_df]
    for (feed_type, normalizer), providers in provider_groups.items():
        feed_filter = (col("feed_type") == feed_type) & col("provider").isin(providers)
        prices = normalizer(messages.filter(feed_filter)).withColumn(
            "feed_type", lit(feed_type)
        )
        tables.append(prices.select(*empty_df.columns).to(empty_df.schema))
    return union_all(tables)
