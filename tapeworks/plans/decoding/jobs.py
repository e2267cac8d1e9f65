"""Jobs that parse raw landed messages into typed rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tapeworks.operators import decode, frames, providers
from tapeworks.session import resolve_output_folder
from tapeworks.sinks.stores import quarantine
from tapeworks.sources.tables import read_messages, read_messages_to_parse, read_table
from tapeworks.storage.scratch import stage
from tapeworks.tasks.fix_messages import FixTrades

Normalizers = Mapping[tuple[str, str], providers.Normalizer]

# Default price normalizers by feed type, with provider-specific overrides.
_DEFAULT_NORMALIZERS = {
    "trades": providers.enveloped_trades,
    "ticks": providers.tick_last_prices,
}
_NORMALIZER_OVERRIDES = {("brimtally", "trades"): providers.compact_trades}


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's channel, type and element count, without validating the elements."""
    return frames.summarize_envelopes(
        read_messages_to_parse(spark, data_dir)
    ).distinct()


def extract_prices_and_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the compact price and quantity strings from each message without parsing it."""
    return frames.extract_compact_texts(read_messages(spark, data_dir)).distinct()


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract only the compact price string from each message."""
    extracted = frames.extract_compact_texts(read_messages(spark, data_dir))
    return extracted.drop("qty_text").distinct()


def extract_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract only the compact quantity string from each message."""
    extracted = frames.extract_compact_texts(read_messages(spark, data_dir))
    return extracted.drop("price_text").distinct()


def _read_decoded_records(
    spark: SparkSession, data_dir: str, feed_type: str
) -> DataFrame:
    return decode.decode(read_messages(spark, data_dir).distinct(), feed_type).drop(
        "recv_ts"
    )


def normalize_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode level 1 messages into one row per tick."""
    return _read_decoded_records(spark, data_dir, "ticks")


def normalize_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode level 2 messages into one row per price level."""
    return _read_decoded_records(spark, data_dir, "book")


def normalize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode level 3 messages into one row per order, with message and order timestamps."""
    return _read_decoded_records(spark, data_dir, "orders")


def normalize_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode enveloped and compact trade messages into one row per trade."""
    return _read_decoded_records(spark, data_dir, "trades")


def normalize_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode candle messages into one row per candle, including every revision."""
    return _read_decoded_records(spark, data_dir, "candles")


def rejected_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that fail their feed type's schema validation, with a reason for each."""
    rejects = decode.rejects(
        decode.validate_messages(read_messages_to_parse(spark, data_dir))
    )
    folder = resolve_output_folder(spark, "rejects", output_dir)
    return quarantine(spark, folder).replace(rejects.distinct())


def build_standard_normalizers(capabilities: DataFrame) -> Normalizers:
    """Map each provider's supported trade and tick feeds to their normalizers.

    Normalizers are Python objects, so the small provider list is collected to the driver.
    """
    return {
        (provider, feed_type): _NORMALIZER_OVERRIDES.get(
            (provider, feed_type), default_normalizer
        )
        for provider, supported_feeds in capabilities.select(
            "provider", "feed_types"
        ).collect()
        for feed_type, default_normalizer in _DEFAULT_NORMALIZERS.items()
        if feed_type in supported_feeds
    }


def normalize_providers(
    spark: SparkSession, data_dir: str, normalizers: Normalizers | None = None
) -> DataFrame:
    """Build one price table from all providers, using a normalizer per provider and feed type."""
    if normalizers is None:
        normalizers = build_standard_normalizers(
            read_table(spark, data_dir, "capabilities")
        )
    return providers.normalize(read_messages(spark, data_dir).distinct(), normalizers)


def normalize_fix_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode FIX trade messages into the price table and quarantine the rejected ones."""
    trades = frames.filter_raw_feed(read_table(spark, data_dir, "frames"), "trades")
    fix_messages = trades.filter(col("raw").startswith("8=FIX")).distinct()
    validated = stage(providers.UdtfNormalizer(FixTrades).check(fix_messages))
    rejected = decode.rejects(validated.withColumn("symbol", col("feed_symbol")))
    quarantine(spark, resolve_output_folder(spark, "fix-trades", output_dir)).replace(
        rejected
    )
    return validated.filter(isnull("reason")).drop("recv_ts", "reason", "raw")
