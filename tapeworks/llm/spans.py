"""Remove byte spans from documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
    zip_with,
)

from tapeworks.functions.logic import let
from tapeworks.llm.corpus import DOC_KEY, doc_key_columns, to_utf8_bytes


def remove_spans(
    docs: DataFrame, spans: DataFrame, counted: Column | bool = False
) -> DataFrame:
    """Remove half-open byte spans (``DOC_KEY``, ``start``, ``end``), which may overlap.

    For each row of ``docs``, return ``doc_id``, ``n_bytes``, ``removed`` (the merged spans, sorted),
    ``kept`` (the remaining bytes) and ``n_counted`` (the number of bytes in ``counted`` spans).
    """
    texts = docs.select("doc_id", *doc_key_columns(), to_utf8_bytes().alias("text"))
    removed_spans = coalesce("removed", array())
    return texts.join(_merge_spans(spans, lit(counted)), DOC_KEY, "left").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        removed_spans.alias("removed"),
        let(col("text"), lambda text: _bytes_outside_spans(text, removed_spans)).alias(
            "kept"
        ),
        zeroifnull("n_counted").alias("n_counted"),
    )


def _merge_spans(spans: DataFrame, counted: Column) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    counted_end = when(counted, col("end"))
    n_counted = F.sum("n_counted").alias("n_counted")
    n_new_bytes = counted_end - greatest(
        "start", F.max(counted_end).over(preceding_window)
    )
    is_island_start = col("start") > F.max("end").over(preceding_window)
    return (
        spans.withColumns(
            {"opens": is_island_start, "n_counted": greatest(n_new_bytes, lit(0))}
        )
        .withColumn("island", count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), n_counted)
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("removed"), n_counted
        )
    )


def _bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. ``array_join`` needs strings; the casts are lossless."""
    gaps = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(text)),
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
