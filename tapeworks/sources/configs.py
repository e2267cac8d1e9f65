"""Readers for collector configuration, from YAML files or from the stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    from_json,
    monotonically_increasing_id,
    posexplode,
)

from tapeworks.operators.subscriptions import Subscriptions
from tapeworks.scaling.rows import ensure_min_parallelism
from tapeworks.schemas import TABLE_SCHEMAS
from tapeworks.session import checkpoint
from tapeworks.sources.tables import read_table
from tapeworks.tasks.config_files import entries_as_json


def read_config_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.yml`` and ``.yaml`` files under a path using the ``feed_configs`` schema.

    Each entry under a file's ``feeds`` becomes a row. ``config_id`` increases with the file's
    modification time and the entry's position. Missing or wrongly typed fields become null, so
    validation reports them.
    """
    files = spark.read.load(
        path,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{yml,yaml}",
    )
    entries = arrow_udf(entries_as_json, "array<string>")("content")
    config = from_json("entry", TABLE_SCHEMAS["feed_configs"])
    return checkpoint(
        files.select(
            "modificationTime", "path", posexplode(entries).alias("place", "entry")
        )
        .orderBy("modificationTime", "path", "place")
        .select(config.alias("config"))
        .select("config.*")
        .withColumn("config_id", monotonically_increasing_id())
    )


def read_configs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the feed configs and the provider capabilities used to validate them."""
    configs = ensure_min_parallelism(read_table(spark, data_dir, "feed_configs"))
    return configs, read_table(spark, data_dir, "capabilities")


def read_subscriptions(spark: SparkSession, data_dir: str) -> Subscriptions:
    """Build subscriptions from the valid configs in ``data_dir``."""
    return Subscriptions(*read_configs(spark, data_dir))
