"""Export health metrics in the Prometheus text format, for file-based monitoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_replace,
    replace,
    struct,
)

from tapeworks.operators.metrics import running_feed_count
from tapeworks.scaling.rows import union_all
from tapeworks.schemas import FEED_KEY
from tapeworks.storage.parts import Parts

# The type and help text of each metric. The last is a single fleet-wide value; the others are
# labelled by feed.
_METRICS = {
    "messages_total": ("counter", "Distinct messages that the feed has landed."),
    "buffer_swaps_total": ("counter", "Segments that the feed has filled."),
    "reconnect_attempts_total": (
        "counter",
        "Times that a collector tried to get the feed back.",
    ),
    "feed_up": ("gauge", "1 if the last logged state of the feed is up, else 0."),
    "feeds_running": ("gauge", "Feeds of the whole fleet that are up."),
}


def _format_label(name: str) -> Column:
    escaped = replace(regexp_replace(name, r'[\\"]', r"\\$0"), lit("\n"), lit(r"\n"))
    return format_string(f'{name}="%s"', escaped)


def write_metrics_text(
    health_metrics: DataFrame, folder: str, prefix: str
) -> DataFrame:
    """Write health metrics as text, and return each ``line`` read back from the output.

    Concatenated in file name order, the files form one valid Prometheus exposition. It replaces
    any previous export; use ``Parts(spark, folder).newest()`` to locate it.
    """
    spark, (*feed_metrics, fleet_metric) = health_metrics.sparkSession, _METRICS
    name = concat(lit(prefix), "metric")
    labels = concat_ws(",", *map(_format_label, FEED_KEY))
    comments = [
        struct(lit(metric).alias("metric"), lit(line).alias("line"))
        for metric, (metric_type, help_text) in _METRICS.items()
        for line in (
            f"# HELP {prefix}{metric} {help_text}",
            f"# TYPE {prefix}{metric} {metric_type}",
        )
    ]
    feed_samples = health_metrics.unpivot(FEED_KEY, feed_metrics, "metric", "value")
    fleet_sample = health_metrics.agg(
        lit(fleet_metric).alias("metric"), running_feed_count()
    )
    lines = union_all(
        [
            spark.tvf.inline(array(*comments)),
            feed_samples.withColumn(
                "line", format_string("%s{%s} %d", name, labels, "value")
            ),
            fleet_sample.withColumn("line", format_string("%s %d", name, fleet_metric)),
        ]
    )
    text = lines.orderBy("metric", *FEED_KEY, "line").select("line")
    return spark.read.text(
        Parts(spark, folder).replace(text.write.text, text.schema)
    ).toDF("line")
