"""Validate collector configs and flatten them into feed subscriptions."""

from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tapeworks.functions.logic import any_of, has_null
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import with_costly_columns
from tapeworks.schemas import (
    FEED_KEY,
    FEED_TYPES,
    MARKETS,
    MODES,
    SCHEDULES,
    TABLE_SCHEMAS,
)

# Buffer defaults for feeds that are not listed in any config.
DEFAULT_CAPACITY = 1000
DEFAULT_TRIGGER = 0.8

_INTEGER_FIELDS = [
    "config_id",
    "reconnect_delay_secs",
    "max_reconnect_attempts",
    "buffer_capacity",
]


def flush_threshold(
    capacity: int = DEFAULT_CAPACITY, trigger: float = DEFAULT_TRIGGER
) -> int:
    """Return the messages per segment: ``capacity * trigger`` rounded down, and at least 1.

    Uses 32-bit float arithmetic to match the collectors: 100 and 0.53 give 52, not 53.
    """
    if capacity <= 0:
        raise ValueError(f"buffer capacity must be above 0, got {capacity}")
    if not 0 <= trigger <= 1:
        raise ValueError(f"buffer trigger must lie from 0 to 1, got {trigger}")
    return max(1, int(np.float32(capacity) * np.float32(trigger)))


def _with_capabilities(configs: DataFrame, capabilities: DataFrame) -> DataFrame:
    """Add the provider's capabilities to each config as ``offers`` (null for unknown providers)."""
    provider_capabilities = capabilities.select(
        "provider", struct("feed_types", "markets").alias("offers")
    )
    return configs.join(provider_capabilities, "provider", "left")


def _symbols_without_feeds() -> Column:
    return F.filter("symbols", lambda symbol: size(symbol["data"]) == 0)["symbol"]


@cache
def _validation_verdict() -> Column:
    def is_invalid_feed(feed: Column) -> Column:
        return ~(feed["feed_type"].isin(FEED_TYPES) & feed["mode"].isin(MODES))

    schema = StructType.fromDDL(TABLE_SCHEMAS["feed_configs"])
    schema_violations = [
        *[has_null(col(field.name), field.dataType) for field in schema],
        *[col(name) < 0 for name in _INTEGER_FIELDS],
        exists("markets", lambda market: ~market.isin(MARKETS)),
        exists(flatten("symbols.data"), is_invalid_feed),
    ]
    return (
        when(any_of(schema_violations), "unreadable")
        .when(col("offers").isNull(), "unknown_provider")
        .when(col("buffer_capacity") == 0, "zero_capacity")
        .when(~col("buffer_swap_trigger").between(0, 1), "bad_trigger")
        .when(col("max_reconnect_attempts") == 0, "zero_attempts")
        .when(~col("r2_upload_schedule").isin(SCHEDULES), "bad_schedule")
        .when(size("symbols") == 0, "no_symbols")
        .when(size(_symbols_without_feeds()) > 0, "no_data_feeds")
        .otherwise("valid")
    )


def validate_configs(configs: DataFrame, capabilities: DataFrame) -> DataFrame:
    """Return a ``verdict`` per config: ``valid``, or the first startup rule it violates.

    For ``no_data_feeds``, ``bad_symbol`` is the first symbol with no feeds configured.
    """
    bad_symbol = when(
        col("verdict") == "no_data_feeds", get(_symbols_without_feeds(), 0)
    )
    return (
        _with_capabilities(configs, capabilities)
        .withColumn("verdict", _validation_verdict())
        .select("config_id", "verdict", bad_symbol.alias("bad_symbol"))
    )


@cache
def _listed_feeds() -> Column:
    """Return an array of a config's distinct ``(feed_type, mode, symbol)`` structs."""

    def add_symbol_to_feeds(symbol: Column) -> Column:
        return transform(
            symbol["data"], lambda feed: feed.withField("symbol", symbol["symbol"])
        )

    return array_distinct(flatten(transform("symbols", add_symbol_to_feeds)))


@cache
def _settings() -> Column:
    """Return a config's feed settings as a struct. Structs from newer configs compare greater."""
    raw_threshold = col("buffer_capacity").cast("float") * col("buffer_swap_trigger")
    return struct(
        "config_id",
        greatest(floor(raw_threshold), lit(1)).alias("threshold"),
        "max_reconnect_attempts",
        "reconnect_delay_secs",
        "db_location",
        "log_location",
        col("r2_bucket").alias("bucket"),
        col("r2_upload_schedule").alias("schedule"),
        (size(array_except("markets", "offers.markets")) == 0).alias("markets_offered"),
    )


def resolve_feed_settings(configs: DataFrame, capabilities: DataFrame) -> DataFrame:
    """Return one row per subscribed feed, with settings from the latest valid config that lists it.

    ``modes`` maps each subscribed mode to the number of configs that request it.
    """
    mode_counts = array(*[count_if(col("mode") == mode) for mode in MODES])
    modes = map_filter(
        map_from_arrays(lit(MODES), mode_counts), lambda _, count: count > 0
    )
    is_offered = array_position("offers.feed_types", col("feed_type")) > 0
    valid_configs = _with_capabilities(configs, capabilities).filter(
        _validation_verdict() == "valid"
    )
    return (
        with_costly_columns(valid_configs, settings=_settings())
        .select("*", inline(_listed_feeds()))
        .groupBy(*FEED_KEY, is_offered.alias("feed_offered"))
        .agg(modes.alias("modes"), F.max("settings").alias("newest"))
        .select(*FEED_KEY, "feed_offered", "modes", "newest.*")
    )


def explode_subscriptions(settings: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode resolved feed settings into one row per feed and mode, including ``extra_cols``."""
    return settings.select(
        *FEED_KEY,
        explode("modes").alias("mode", "n_configs"),
        "config_id",
        "schedule",
        "threshold",
        "feed_offered",
        "markets_offered",
        *extra_cols,
    )


class Subscriptions:
    """Feed settings resolved once from the valid configs, for use on batch or streaming frames."""

    def __init__(self, configs: DataFrame, capabilities: DataFrame) -> None:
        self._settings = Lookup(resolve_feed_settings(configs, capabilities), FEED_KEY)

    def feeds(self) -> DataFrame:
        """Return one row per subscribed feed, as produced by ``resolve_feed_settings``."""
        return self._settings.table

    def listed(self, *setting_cols: str) -> DataFrame:
        """Return one row per subscribed feed and mode, with standard settings and ``setting_cols``."""
        return explode_subscriptions(self.feeds(), *setting_cols)

    def symbols(self, feed_type: str, mode: str) -> DataFrame:
        """Return the symbols subscribed to ``feed_type`` in ``mode``, across all providers."""
        is_match = (col("feed_type") == feed_type) & (col("mode") == mode)
        return self.listed().filter(is_match).select("symbol")

    def keep(
        self, df: DataFrame, *setting_cols: str, spread_by: str = "seq"
    ) -> DataFrame:
        """Filter ``df`` to subscribed feeds and add each feed's ``setting_cols``."""
        return self._settings.join(df, "inner", spread_by).select(
            *df.columns, *setting_cols
        )

    def route(self, messages: DataFrame, *setting_cols: str) -> DataFrame:
        """Filter messages to subscribed feeds and emit one row per message and recording ``mode``."""
        return self.keep(messages, "modes", *setting_cols).select(
            *FEED_KEY,
            "seq",
            explode(map_keys("modes")).alias("mode"),
            "recv_ts",
            "raw",
            *setting_cols,
        )

    def with_threshold(self, df: DataFrame, spread_by: str = "seq") -> DataFrame:
        """Add the flush ``threshold`` of each row's feed. Unsubscribed feeds get the default."""
        threshold = coalesce("threshold", lit(flush_threshold())).alias("threshold")
        return self._settings.join(df, "left", spread_by).select(*df.columns, threshold)
