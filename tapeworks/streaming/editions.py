"""Version history of a recorder's subscriptions as its configs change.

An *edition* is a complete set of configs with an effective start time, from which it supersedes all
earlier editions. A frame uses the edition in effect at its receive time, however late it arrives,
so exactly one config determines its routing.
"""

import json
import math
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    to_json,
    xxhash64,
)

from tapeworks.functions.times import epoch_micros, instant
from tapeworks.operators.config_changes import compare_subscriptions
from tapeworks.operators.subscriptions import (
    resolve_feed_settings,
    explode_subscriptions,
)
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import union_all
from tapeworks.schemas import FEED_KEY
from tapeworks.sinks.destinations import location_folder_name
from tapeworks.storage.folder import Folder
from tapeworks.storage.table import Table

_CONFIG_VERSIONS_FILE = "_editions.json"
_INTERVALS_SCHEMA = "array<struct<start bigint, end bigint, is_withdrawn boolean>>"


class ConfigVersion(NamedTuple):
    """An edition's start time in epoch microseconds (None if unbounded) and content digest."""

    start: int | None
    digest: str


class SubscriptionHistory:
    """Stores every version of every subscription under a recorder's output folder.

    Editions are numbered from 0 in the order they are added. One session may add editions while
    another routes frames; the routing session picks them up in its next batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._table = Table(spark, f"{folder}/subscriptions")
        self._routed_loads = Folder(spark, f"{folder}/routing")
        self._routes: dict[int, Lookup] = {}

    def editions(self) -> list[ConfigVersion]:
        """Return all editions, oldest first."""
        if not self._table.exists():
            return []
        text = Folder(self._spark, self._table.parts.newest().path).read_text(
            _CONFIG_VERSIONS_FILE
        )
        return [ConfigVersion(*fields) for fields in json.loads(text)]

    def versions(self) -> DataFrame:
        """Return one row per ``edition`` and subscription, with its settings and validity interval.

        The interval is [``valid_from``, ``valid_to``), where null means unbounded. ``is_withdrawn``
        marks versions that later editions supersede for their entire interval.
        """
        return self._table.read()

    def subscriptions(self, edition: int | None = None) -> DataFrame:
        """Return the subscriptions of one edition, by default the latest."""
        edition_id = len(self.editions()) - 1 if edition is None else edition
        return self.versions().filter(col("edition") == edition_id)

    def changes(self) -> DataFrame:
        """Return what each ``edition`` added, dropped or edited relative to the previous one."""
        versions = self.versions()
        edition = col("edition")
        previous = versions.withColumn("edition", edition + 1).filter(
            edition < len(self.editions())
        )
        return compare_subscriptions(previous, versions, "edition")

    def preview(
        self, configs: DataFrame, capabilities: DataFrame, valid_from: datetime | None
    ) -> DataFrame:
        """Return the changes ``adopt`` would make, without writing anything.

        Compares against the edition in effect at ``valid_from``, or the latest if that is None.
        If no edition is in effect, every subscription is reported as added.
        """
        proposed = _build_subscriptions(configs, capabilities)
        if not self.editions():
            return compare_subscriptions(proposed.limit(0), proposed)
        if valid_from is None:
            return compare_subscriptions(self.subscriptions(), proposed)
        return compare_subscriptions(
            self.versions().filter(_is_effective_at(instant(valid_from))), proposed
        )

    def adopt(
        self, configs: DataFrame, capabilities: DataFrame, valid_from: datetime | None
    ) -> int:
        """Apply the valid configs starting at ``valid_from`` and return their edition number.

        If ``valid_from`` is None, they apply to every frame not yet recorded. Configs already in
        effect from the same start time reuse their edition, so restarts are idempotent.
        """
        editions = self.editions()
        edition = ConfigVersion(
            valid_from and epoch_micros(valid_from), _digest(configs, capabilities)
        )
        for edition_id, interval in enumerate(_compute_validity_intervals(editions)):
            if editions[edition_id] == edition and not interval["is_withdrawn"]:
                return edition_id
        subscriptions = _build_subscriptions(configs, capabilities)
        existing = [self.versions()] if editions else []
        versions = union_all(
            [*existing, subscriptions.withColumn("edition", lit(len(editions)))]
        )
        versions = _with_validity_intervals(versions, [*editions, edition])

        def write_versions(path: str) -> None:
            versions.write.parquet(path)
            Folder(self._spark, path).create_text(
                _CONFIG_VERSIONS_FILE, json.dumps([*editions, edition])
            )

        self._table.parts.replace(write_versions, versions.schema)
        return len(editions)

    def route(
        self, messages: DataFrame, *settings: str, load_id: int | None = None
    ) -> DataFrame:
        """Return each message once per ``mode`` subscribed in its ``edition``, with ``settings``.

        A batch replayed after a crash uses the same editions as its first attempt, because some of
        its rows may already have been written.
        """
        subscribed = self.keep(messages, "modes", *settings, load_id=load_id)
        return explode_modes(subscribed).select(
            *messages.columns, "edition", "mode", *settings
        )

    def keep(
        self, messages: DataFrame, *settings: str, load_id: int | None = None
    ) -> DataFrame:
        """Like ``route``, but return each subscribed message once, regardless of its modes.

        Available settings include the feed's list of ``modes`` and its store folder, ``place``.
        """
        editions = self.editions()
        if load_id is not None:
            editions = editions[
                : int(self._routed_loads.settle(str(load_id), str(len(editions))))
            ]
        if len(editions) not in self._routes:
            versions = _with_validity_intervals(self.versions(), editions).filter(
                "NOT is_withdrawn"
            )
            self._routes = {len(editions): Lookup(_group_by_feed(versions), FEED_KEY)}
        routed = (
            self._routes[len(editions)]
            .join(messages)
            .filter(_is_effective_at(col("recv_ts")))
        )
        return routed.select(*messages.columns, "edition", *settings)


def explode_modes(messages: DataFrame) -> DataFrame:
    """Explode ``modes`` into one row per message and ``mode``."""
    return messages.withColumn("mode", explode("modes")).drop("modes")


def _group_by_feed(versions: DataFrame) -> DataFrame:
    grouped = versions.groupBy(versions.drop("mode", "n_configs").columns)
    feeds = grouped.agg(sort_array(collect_list("mode")).alias("modes"))
    return feeds.withColumn("place", location_folder_name("db_location"))


def _build_subscriptions(configs: DataFrame, capabilities: DataFrame) -> DataFrame:
    settings = resolve_feed_settings(configs, capabilities)
    return explode_subscriptions(settings, "db_location", "log_location", "bucket")


def _is_effective_at(timestamp: Column) -> Column:
    has_started = isnull("valid_from") | (timestamp >= col("valid_from"))
    not_expired = isnull("valid_to") | (timestamp < col("valid_to"))
    return ~col("is_withdrawn") & has_started & not_expired


def _compute_validity_intervals(editions: list[ConfigVersion]) -> list[dict]:
    """Compute each edition's interval, which ends at the earliest start of any later edition."""
    intervals, end = [], math.inf
    for edition in reversed(editions):
        start = -math.inf if edition.start is None else edition.start
        valid_to = end if math.isfinite(end) else None
        intervals.append(
            {"start": edition.start, "end": valid_to, "is_withdrawn": end <= start}
        )
        end = min(start, end)
    return intervals[::-1]


def _with_validity_intervals(
    versions: DataFrame, editions: list[ConfigVersion]
) -> DataFrame:
    """Add validity columns from the given editions. Rows of any later edition get nulls."""
    intervals = from_json(
        lit(json.dumps(_compute_validity_intervals(editions))), _INTERVALS_SCHEMA
    )
    interval = get(intervals, col("edition"))
    return versions.withColumns(
        {
            "valid_from": timestamp_micros(interval["start"]),
            "valid_to": timestamp_micros(interval["end"]),
            "is_withdrawn": interval["is_withdrawn"],
        }
    )


def _digest(*tables: DataFrame) -> str:
    """Compute an order-independent digest by summing row hashes."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38, 0)").alias("row_hash")
    hashes = union_all(table.select(row_hash) for table in tables)
    return str(hashes.agg(F.sum("row_hash")).first()[0])
