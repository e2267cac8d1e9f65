"""Message delivery checks: sequence gaps, resent messages, latency and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    posexplode,
    sha2,
    size,
    struct,
    try_subtract,
    when,
)

from tapeworks.functions.payloads import unknown_keys
from tapeworks.functions.times import micros_between, parse_provider_time, utc_date
from tapeworks.operators.decode import validate_messages
from tapeworks.scaling.rows import with_costly_columns
from tapeworks.scaling.running import FrameBounds, lowest, previous, row_count, total
from tapeworks.scaling.slices import scan_derived, deduplicate_and_scan
from tapeworks.schemas import FEED_KEY, FEED_TYPES

# Exclude candles because their timestamp is the start of the minute, not the send time.
_TIMED_FEED_TYPES = [name for name in FEED_TYPES if name != "candles"]


def find_sequence_gaps(frames: DataFrame) -> DataFrame:
    """Find ranges of missing sequence numbers between consecutive ingested frames of a feed."""
    seq, prev_seq = col("seq"), col("prior.seq")
    sequence_numbers = frames.select(*FEED_KEY, "seq", "recv_ts")
    return (
        deduplicate_and_scan(
            sequence_numbers, FEED_KEY, ["seq"], prior=previous("seq", "recv_ts")
        )
        .filter(seq > prev_seq + 1)
        .select(
            *FEED_KEY,
            (prev_seq + 1).alias("gap_from"),
            (seq - 1).alias("gap_to"),
            try_subtract(seq - 1, prev_seq).alias("n_missing"),
            col("prior.recv_ts").alias("before_ts"),
            col("recv_ts").alias("after_ts"),
        )
    )


def find_resent_messages(messages: DataFrame) -> DataFrame:
    """Find non-empty envelopes whose raw text repeats an earlier message on the same feed.

    Payloads are grouped by SHA-256 hash, and only the few repeated ones are parsed.
    """
    hashed = messages.withColumn("digest", sha2("raw", 256))
    first_seen = lowest(struct("seq", "recv_ts"))
    numbered = deduplicate_and_scan(
        hashed, ["digest", *FEED_KEY], ["seq"], first=first_seen, place=row_count()
    )
    n_elements = coalesce(*map(array_size, FEED_TYPES))
    return (
        validate_messages(numbered.filter(col("place") > 1), compact=False)
        .filter(n_elements > 0)
        .select(
            *FEED_KEY,
            "seq",
            col("first.seq").alias("first_seq"),
            (col("place") - 1).alias("copy_no"),
            micros_between("first.recv_ts", "recv_ts").alias("delay_us"),
        )
    )


def sent_times() -> Column:
    """Return the timestamp strings of a validated message's elements, or null for candles."""
    return coalesce(*[f"{name}.timestamp" for name in _TIMED_FEED_TYPES])


def compute_element_latencies(messages: DataFrame) -> DataFrame:
    """Compute the event-to-receive ``latency_us`` of each element with a parseable timestamp."""
    timed_messages = messages.filter(col("feed_type").isin(_TIMED_FEED_TYPES))
    latency = micros_between(parse_provider_time("sent"), "recv_ts")
    elements = validate_messages(
        timed_messages, _TIMED_FEED_TYPES, compact=False
    ).select(
        *FEED_KEY, "seq", "recv_ts", posexplode(sent_times()).alias("data_pos", "sent")
    )
    return (
        with_costly_columns(elements, latency_us=latency)
        .filter(isnotnull("latency_us"))
        .select(
            *FEED_KEY, "seq", "data_pos", utc_date("recv_ts").alias("day"), "latency_us"
        )
        .distinct()
    )


def compute_daily_latency(messages: DataFrame) -> DataFrame:
    """Compute the exact minimum, median, 99th percentile and maximum latency per feed and day."""
    group_keys = [*FEED_KEY, "day"]
    latency = col("latency_us")
    histogram = (
        compute_element_latencies(messages).groupBy(*group_keys, latency).count()
    )
    ranked = scan_derived(
        histogram,
        group_keys,
        ["latency_us"],
        rank=total("count"),
        n_above=total("count", FrameBounds.AFTER),
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * col("rank") >= percent * (
            col("rank") + col("n_above")
        )
        return F.min(when(reaches_percentile, latency)).alias(f"p{percent}_us")

    return ranked.groupBy(*group_keys).agg(
        F.sum("count").alias("n_elements"),
        F.sum(when(latency < 0, col("count")).otherwise(0)).alias("n_negative"),
        F.min(latency).alias("min_us"),
        percentile(50),
        percentile(99),
        F.max(latency).alias("max_us"),
    )


def find_unknown_fields(messages: DataFrame) -> DataFrame:
    """Summarize occurrences of element fields in valid envelopes that no payload schema defines.

    Few messages have unknown fields, so only those are validated and shuffled.
    """
    drifted_messages = with_costly_columns(messages, unknown=unknown_keys()).filter(
        size("unknown") > 0
    )
    return (
        validate_messages(drifted_messages, compact=False)
        .filter(isnull("reason"))
        .select(*FEED_KEY, "seq", "recv_ts", explode("unknown").alias("field_name"))
        .distinct()
        .groupBy("provider", "feed_type", "field_name")
        .agg(
            count("*").alias("n_frames"),
            count_distinct("symbol").alias("n_symbols"),
            F.min("recv_ts").alias("first_seen"),
            F.max("recv_ts").alias("last_seen"),
        )
    )
