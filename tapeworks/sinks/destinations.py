"""Destinations for a stream's messages and records: a single store, or one store per location."""

from collections.abc import Iterable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, left, lit, regexp_replace, sha2

from tapeworks.sinks.stores import LAYOUTS, store_table
from tapeworks.storage.folder import Folder, OwnFolder
from tapeworks.storage.table import parquet_writer, scan_parts

_LOCATION_PREFIX = "place="


def location_folder_name(location: Column | str) -> Column:
    """Return a safe folder name for a configured location, with a hash to prevent collisions."""
    slug = left(regexp_replace(location, "[^A-Za-z0-9]+", "_"), lit(40))
    return concat_ws("-", slug, left(sha2(location, 256), lit(32)))


class SingleStore:
    """The raw, typed and quarantine tables, stored directly under an output folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = cache(partial(store_table, spark, folder))

    def append(
        self, table_name: str, rows: DataFrame, load_id: int, in_ranges: bool = False
    ) -> DataFrame:
        """Append a load to the given table, and return its rows read back from storage."""
        self._table(table_name).append(rows, load_id, in_ranges)
        return self._table(table_name).read_last_load()


class StorePerLocation:
    """One ``stores/place=<place>`` folder per location, each laid out like a ``SingleStore``.

    Each store has its own tables and versions, so it can be read, copied or shared independently.
    A single Spark job stages a table's load for all stores; the partitions are then moved to them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._root = Folder(spark, f"{folder}/stores")
        self._table = cache(partial(store_table, spark))

    def folder_of(self, location_key: str) -> str:
        """Return the store path for a location key (a value of the ``place`` column)."""
        return f"{self._root.path}/{_LOCATION_PREFIX}{location_key}"

    def open(self, locations: Iterable[tuple[str, str]]) -> None:
        """Initialize a store for each ``(location, location_key)`` pair and record its location."""
        for location, location_key in locations:
            self._root.settle(
                f"{_LOCATION_PREFIX}{location_key}/_location.txt", location
            )

    def append(
        self, table_name: str, rows: DataFrame, load_id: int, in_ranges: bool = False
    ) -> DataFrame:
        """Append each row to the given table in its ``place`` store, and read the rows back."""
        schema, (partition_by, sort_by) = rows.drop("place").schema, LAYOUTS[table_name]
        with OwnFolder(self._spark, f"{self._root.path}/_draft") as staging:
            parquet_writer(rows, ["place", *partition_by], sort_by, in_ranges).save(
                staging.path
            )
            staged_names, parts = set(staging.names()), []
            for store in {
                name
                for name in staged_names.union(self._root.names())
                if name.startswith(_LOCATION_PREFIX)
            }:
                table = self._table(f"{self._root.path}/{store}", table_name)
                if store in staged_names:
                    table.adopt(partial(staging.move, store), schema, load_id)
                    parts.append(table.parts.newest())
                elif not table.exists():
                    table.adopt(lambda _: None, schema, load_id)
        return scan_parts(self._spark, parts, schema)
