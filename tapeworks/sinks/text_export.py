"""Export messages as plain text, for manual inspection and line-oriented tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from pyspark.sql.types import StructType

from tapeworks.functions.times import utc_date
from tapeworks.schemas import INSTRUMENT_KEY
from tapeworks.storage.folder import Folder
from tapeworks.storage.parts import Parts

_GROUP = [*INSTRUMENT_KEY, "day"]
_SIZES_SCHEMA = (
    "provider string, symbol string, day date, n_bytes bigint, n_line_feeds bigint"
)


def export_text(messages: DataFrame, folder: str) -> DataFrame:
    """Deduplicate the messages of one feed type and write each verbatim, followed by a line feed.

    Output is partitioned by provider, symbol and day, and each partition's files are in ``seq``
    order when sorted by name. It replaces any previous export; ``Parts(spark, folder).newest()``
    locates it. Returns one row per partition, with sizes measured from the written files.
    """
    spark = messages.sparkSession
    messages_with_day = messages.withColumn("day", utc_date("recv_ts"))
    text = (
        messages_with_day.select(*_GROUP, "seq", "raw")
        .distinct()
        .repartitionByRange(*_GROUP, "seq")
        .sortWithinPartitions(*_GROUP, "seq")
        .drop("seq")
    )
    writer = text.write.partitionBy(_GROUP).option("maxRecordsPerFile", 0)
    path = Parts(spark, folder).replace(writer.text, text.schema)
    partition_stats = messages_with_day.groupBy(*_GROUP).agg(
        count_distinct("seq").alias("n_messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return partition_stats.join(
        _measure_export_sizes(spark, path, text.schema), _GROUP, "left"
    )


def _measure_export_sizes(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Count bytes and line feeds per partition. Spark reads empty partition values as null."""
    if all(name.startswith("_") for name in Folder(spark, path).names()):
        return spark.createDataFrame([], _SIZES_SCHEMA)
    return (
        spark.read.schema(schema)
        .text(path, lineSep="\n")
        .groupBy(*_GROUP, "_metadata.file_name", "_metadata.file_size")
        .count()
        .fillna("", INSTRUMENT_KEY)
        .groupBy(*_GROUP)
        .agg(F.sum("file_size").alias("n_bytes"), F.sum("count").alias("n_line_feeds"))
    )
