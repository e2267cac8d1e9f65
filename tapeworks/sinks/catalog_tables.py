"""Store the typed tables as bucketed Spark catalog tables that can be joined without a shuffle.

All five are bucketed identically, by instrument and minute. Bucketing by instrument alone would
put a high-volume symbol in a single bucket and skew every downstream join.
"""

import json
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tapeworks.functions.times import MINUTE, floor_time
from tapeworks.schemas import FEED_TYPES, INSTRUMENT_KEY
from tapeworks.session import run_concurrently
from tapeworks.sinks.stores import quarantine, route_messages, typed_table_builders
from tapeworks.storage.folder import Folder
from tapeworks.storage.parts import Parts
from tapeworks.storage.scratch import staged

BUCKET_KEY = [*INSTRUMENT_KEY, "minute_start"]

_BUCKETS_FILE = "_buckets.json"


class CatalogTables:
    """One bucketed table per feed type under an output folder, plus a quarantine table.

    ``minute_start`` is the minute of a record's ``ts``, or of ``recv_ts`` if ``ts`` is unparseable.
    All table metadata is stored in the folder, so no persistent metastore is required.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._quarantine = quarantine(spark, folder)
        self._parts = {name: Parts(spark, f"{folder}/{name}") for name in FEED_TYPES}

    def replace(self, messages: DataFrame, num_buckets: int) -> None:
        """Decode already deduplicated messages and overwrite the tables with them."""
        with staged(route_messages(messages), ["shelf"]) as routed:
            builders = typed_table_builders(routed)
            run_concurrently(
                self._spark,
                lambda: self._quarantine.replace(builders["quarantine"]()),
                *[
                    partial(self._write, name, builders[name](), num_buckets)
                    for name in FEED_TYPES
                ],
            )

    def register(self, prefix: str = "recorded_") -> None:
        """Register each table's current version in the catalog, e.g. as ``recorded_trades``.

        An external table of the same name is replaced. Any other kind is kept and causes an error.
        """
        spark, catalog = self._spark, self._spark.catalog
        for feed_type, parts in self._parts.items():
            name, part = prefix + feed_type, parts.newest()
            folder = Folder(spark, part.path)
            if (
                catalog.tableExists(name)
                and catalog.getTable(name).tableType == "EXTERNAL"
            ):
                spark.sql(f"DROP TABLE {name}")
            key = ", ".join(BUCKET_KEY)
            num_buckets = json.loads(folder.read_text(_BUCKETS_FILE))
            spark.sql(f"""
                CREATE TABLE {name} ({parts.schema(part).toNullable().toDDL()}) USING parquet
                PARTITIONED BY (day) CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS
                LOCATION {json.dumps(folder.address(), ensure_ascii=False)}
            """)
            catalog.recoverPartitions(name)

    def _write(self, feed_type: str, records: DataFrame, num_buckets: int) -> None:
        """Write through a temporary external table, since Spark only buckets named tables."""
        rows = records.withColumn(
            "minute_start", floor_time(coalesce("ts", "recv_ts"), MINUTE)
        )

        def write_bucketed(path: str) -> None:
            folder = Folder(self._spark, path)
            temp_table = f"draft_{uuid.uuid4().hex}"
            writer = rows.repartition(num_buckets, *BUCKET_KEY).write.partitionBy("day")
            writer = writer.bucketBy(num_buckets, *BUCKET_KEY).sortBy(*BUCKET_KEY)
            writer.saveAsTable(temp_table, format="parquet", path=folder.address())
            self._spark.sql(f"DROP TABLE {temp_table}")
            folder.create_text(_BUCKETS_FILE, json.dumps(num_buckets))

        self._parts[feed_type].replace(write_bucketed, rows.schema)
