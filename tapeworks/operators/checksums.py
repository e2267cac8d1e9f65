"""Verify capture completeness by comparing message checksums with the reconstructed order book."""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tapeworks.operators.book_replay import replay_books
from tapeworks.operators.order_history import as_placements
from tapeworks.scaling.lookup import Lookup
from tapeworks.schemas import ARRIVAL_ORDER, INSTRUMENT_KEY
from tapeworks.session import checkpoint
from tapeworks.tasks.ladder import checksum

_CHECKSUM_SCHEMA = pa.schema({"computed": pa.int64()})


@dataclass(frozen=True)
class ChecksumSpec:
    """A provider's order book checksum format: the CRC-32 of the asks, ``|`` and the bids.

    Each side lists its top ``depth`` levels, best first, as comma-separated ``price:qty`` pairs.
    Level 3 lists ``order_id:price:qty`` for every order at those levels, sorted by ID within a level.
    Numbers are scaled by fixed powers of ten and rounded to integers, so that 1.5 and 15 differ.
    """

    depth: int = 10
    price_decimals: int = 10
    qty_decimals: int = 8


def compute_checksums(
    messages: DataFrame, spec: ChecksumSpec = ChecksumSpec()
) -> DataFrame:
    """Return the ``computed`` checksum per level 2 message, or level 3 via ``as_placements``."""
    checksum_fn = partial(
        checksum, scales=(10.0**spec.price_decimals, 10.0**spec.qty_decimals)
    )
    return replay_books(messages, checksum_fn, _CHECKSUM_SCHEMA, spec.depth)


def verify_level_checksums(
    messages: DataFrame, spec: ChecksumSpec = ChecksumSpec()
) -> DataFrame:
    """Return one row per level 2 message with its ``checksum``, ``computed`` value and ``status``.

    The status is ``match`` if the checksums agree, or ``mismatch`` if they differ after an earlier
    match for the same book. Differences before the first match are ``unconfirmed``: the initial
    snapshot may be missing or the provider may use another format, and neither implies message loss.
    """
    computed = checkpoint(compute_checksums(messages, spec))
    position = struct(*ARRIVAL_ORDER)
    is_match = col("checksum") == col("computed")
    first_matches = (
        computed.filter(is_match)
        .groupBy(*INSTRUMENT_KEY)
        .agg(F.min(position).alias("anchor"))
    )
    status = (
        when(is_match, "match")
        .when(position > col("anchor"), "mismatch")
        .otherwise("unconfirmed")
    )
    with_first_match = Lookup(first_matches, INSTRUMENT_KEY).join(computed, "left")
    return with_first_match.select(*computed.columns, status.alias("status"))


def verify_order_checksums(
    messages: DataFrame, spec: ChecksumSpec = ChecksumSpec()
) -> DataFrame:
    """Verify level 3 checksums, which cover individual orders. See ``verify_level_checksums``."""
    return verify_level_checksums(checkpoint(as_placements(messages)), spec)
