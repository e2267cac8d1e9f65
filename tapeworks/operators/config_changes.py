"""Analyze the impact of config changes on subscriptions.

A text diff reveals little of the impact. A newer config overrides older ones for the same feeds,
and a single typo invalidates a config, which stops recording of every feed listed only there.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from tapeworks.schemas import FEED_KEY

# Settings that determine where a frame is stored, logged and archived, and in which segment.
_ROUTING_COLUMNS = ["db_location", "log_location", "bucket", "schedule", "threshold"]
_REPORT_COLUMNS = ["config_id", *_ROUTING_COLUMNS]


def compare_subscriptions(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
    """Return one row per subscription whose ``change`` is ``added``, ``dropped`` or ``edited``.

    Each row has the ``old_`` and ``new_`` value of each setting, and ``edited_settings`` lists those
    that differ. Feeds that only move to another config with the same settings are omitted.
    ``keys`` are additional join keys for the comparison.
    """
    join_keys = [*keys, *FEED_KEY, "mode"]
    old = before.select(*join_keys, struct(*_REPORT_COLUMNS).alias("old"))
    new = after.select(*join_keys, struct(*_REPORT_COLUMNS).alias("new"))
    changed_names = [
        when(col("old")[name] != col("new")[name], name) for name in _ROUTING_COLUMNS
    ]
    edited_settings = concat_ws(",", *changed_names)
    change = (
        when(isnull("old"), "added")
        .when(isnull("new"), "dropped")
        .when(edited_settings != "", "edited")
    )
    values = [
        col(side)[name].alias(f"{side}_{name}")
        for name in _REPORT_COLUMNS
        for side in ("old", "new")
    ]
    return (
        old.join(new, join_keys, "full")
        .select(
            *join_keys,
            change.alias("change"),
            edited_settings.alias("edited_settings"),
            *values,
        )
        .filter(isnotnull("change"))
    )


def with_message_counts(changes: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``n_messages``, the distinct message count per feed, to show each change's impact."""
    counts = messages.groupBy(*FEED_KEY).agg(count_distinct("seq").alias("n_messages"))
    n_messages = zeroifnull("n_messages").alias("n_messages")
    return changes.join(counts, FEED_KEY, "left").select(*changes.columns, n_messages)
