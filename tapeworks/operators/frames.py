"""Raw feeds: filter captured socket frames without decoding or modifying them.

A *message* is the payload of a text frame. A frame ingested twice is a *duplicate*, while the same
text with a different ``seq`` is a separate message. All operations are stateless and retain
duplicates, so they support both batch and streaming DataFrames.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, when

from tapeworks.functions.payloads import envelope_header, envelope_outline
from tapeworks.functions.text import price_text, extract_quantity_text
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import with_costly_columns
from tapeworks.schemas import FEED_KEY, FEED_TYPES


def is_text() -> Column:
    """Return whether a frame contains a message, as opposed to a ping, close or read error."""
    return (col("frame_kind") == "text") & col("raw").isNotNull()


def text_frames(frames: DataFrame) -> DataFrame:
    """Return frames that contain a message, without validating or deduplicating them."""
    return frames.filter(is_text()).select(*FEED_KEY, "seq", "recv_ts", "raw")


def filter_raw_feed(
    frames: DataFrame, feed_type: str, symbols: Iterable[str] | DataFrame | None = None
) -> DataFrame:
    """Return the text frames of one feed type across all providers.

    ``symbols`` optionally filters by a list, or by the ``symbol`` column of a DataFrame of any size.
    """
    if feed_type not in FEED_TYPES:
        raise ValueError(f"feed type must be one of {FEED_TYPES}, got {feed_type!r}")
    messages = text_frames(frames).filter(col("feed_type") == feed_type)
    if symbols is None:
        return messages
    if isinstance(symbols, DataFrame):
        symbol_lookup = Lookup(symbols.select("symbol").distinct(), ["symbol"])
        return symbol_lookup.join(messages, "left_semi").select(*messages.columns)
    return messages.filter(col("symbol").isin(list(symbols)))


def drop_snapshots(messages: DataFrame) -> DataFrame:
    """Drop messages that are well-formed JSON of type ``snapshot``.

    Only payloads containing that word, or a Unicode escape that could encode it, need to be parsed.
    """
    raw = col("raw")
    may_be_snapshot = raw.contains("snapshot") | raw.contains("\\u")
    return messages.filter(
        ~when(may_be_snapshot, envelope_header()["type"]).eqNullSafe("snapshot")
    )


def summarize_envelopes(messages: DataFrame) -> DataFrame:
    """Return each message's channel, type and element count without validating the elements."""
    return with_costly_columns(messages, outline=envelope_outline()).select(
        *FEED_KEY,
        "seq",
        col("outline").isNotNull().alias("is_object"),
        "outline.channel",
        col("outline.type").alias("msg_type"),
        "outline.n_elements",
    )


def extract_compact_texts(messages: DataFrame) -> DataFrame:
    """Extract the compact price and quantity strings from each message without parsing it."""
    return messages.select(
        *FEED_KEY,
        "seq",
        price_text("raw").alias("price_text"),
        extract_quantity_text("raw").alias("qty_text"),
    )


def find_unsupported(frames: DataFrame, capabilities: DataFrame) -> DataFrame:
    """Find frames of any kind whose provider is unknown or does not support their feed type."""
    capability_lookup = Lookup(
        capabilities.select("provider", "feed_types"), ["provider"]
    )
    is_supported = array_position("feed_types", col("feed_type")) > 0
    reason = when(is_supported.isNull(), "unknown_provider").when(
        ~is_supported, "feed_not_offered"
    )
    return (
        capability_lookup.join(frames, "left")
        .select(*FEED_KEY, "seq", "recv_ts", "frame_kind", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
