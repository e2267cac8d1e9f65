"""Sequence number bitmaps for deduplicating and ranking rows with large payloads.

One bit per sequence number is enough to identify new messages and their positions in a feed.
The results are joined back to the messages in their existing partitions, so payloads are shuffled
only once, into storage order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    zeroifnull,
)

from tapeworks.functions.numbers import ColumnOrName, bit_mask, bitmap_word_index
from tapeworks.scaling.lookup import Lookup
from tapeworks.session import SLICE_ROWS, estimate_partitions


def build_bitmaps(
    df: DataFrame, keys: Sequence[ColumnOrName], number: str
) -> DataFrame:
    """Aggregate the ``number`` column into 64-bit bitmaps, one row per key and ``_word`` index.

    Each row has the bitmap (``_bits``), the minimum and maximum number (``_low``, ``_high``), and
    the row count including duplicates (``_rows``).
    """
    return df.groupBy(*keys, bitmap_word_index(number).alias("_word")).agg(
        bit_or(bit_mask(number)).alias("_bits"),
        F.min(number).alias("_low"),
        F.max(number).alias("_high"),
        count("*").alias("_rows"),
    )


def with_existing_bits(
    bitmaps: DataFrame, existing_bitmaps: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Add ``_held``: the bits of each word also set in ``existing_bitmaps``, or 0 if none."""
    if existing_bitmaps is None:
        return bitmaps.withColumn("_held", lit(0).cast("bigint"))
    existing_words = existing_bitmaps.select(
        *keys, "_word", col("_bits").alias("_held")
    )
    common_bits = zeroifnull("_held").bitwiseAND(col("_bits"))
    return bitmaps.join(existing_words, [*keys, "_word"], "left").withColumn(
        "_held", common_bits
    )


def new_bit_count() -> Column:
    """Count the new sequence numbers in each word returned by ``with_existing_bits``."""
    return bit_count("_bits") - bit_count("_held")


class BitmapWordLookup:
    """Lookup table of values per key and ``_word``, joined to rows by sequence number.

    Adjacent words are packed into one row, so the table can be broadcast for much larger inputs.

    Attributes:
        is_small: whether the lookup can be joined without shuffling the input rows.
    """

    def __init__(
        self, word_values: DataFrame, keys: Sequence[str], number: str
    ) -> None:
        entry = struct("_word", struct(*word_values.drop(*keys, "_word").columns))
        pages = word_values.groupBy(
            *keys, bitmap_word_index("_word").alias("_page")
        ).agg(map_from_entries(collect_list(entry)).alias("_words"))
        self._pages = Lookup(pages, [*keys, "_page"])
        self._number = number
        self.is_small = self._pages.is_small

    def join(self, df: DataFrame) -> DataFrame:
        """Left join the values for each row's bitmap word, with nulls for unmatched rows."""
        word_index = bitmap_word_index(self._number)
        return (
            self._pages.join(
                df.withColumn("_page", bitmap_word_index(word_index)),
                "left",
                self._number,
            )
            .withColumn("_values", try_element_at("_words", word_index))
            .select(*df.columns, "_values.*")
        )


def range_partition_new_rows(
    df: DataFrame,
    bitmaps: DataFrame,
    keys: Sequence[str],
    number: str,
    sort_cols: Sequence[str],
) -> DataFrame:
    """Return the distinct new rows, range-partitioned and sorted by ``sort_cols``.

    ``bitmaps`` is the materialized output of ``with_existing_bits`` and must cover ``df``.
    Duplicates are dropped within each range partition. Rows are deduplicated beforehand only when
    a word has a very large number of duplicates, as this costs a second shuffle.
    """
    spark = df.sparkSession
    duplicate_count = col("_rows") - bit_count("_bits")
    agg_exprs = (
        F.sum(new_bit_count()),
        F.max(duplicate_count),
        count_if(col("_held") != 0),
    )
    n_new_rows, max_duplicates, n_existing_words = bitmaps.agg(
        *map(zeroifnull, agg_exprs)
    ).first()
    if n_existing_words:
        existing_words = bitmaps.filter("_held != 0").groupBy(*keys, "_word")
        lookup = BitmapWordLookup(
            existing_words.agg(bit_or("_held").alias("_held")), keys, number
        )
        is_new = zeroifnull("_held").bitwiseAND(bit_mask(number)) == 0
        df = lookup.join(df).filter(is_new).drop("_held")
    if max_duplicates > SLICE_ROWS.get(spark):
        df = df.distinct()
    repartition_args = (
        [n_partitions, *sort_cols]
        if (n_partitions := estimate_partitions(spark, n_new_rows))
        else sort_cols
    )
    # Unlike ``distinct``, a window deduplicates by sorting and avoids a hash table of payloads.
    dedup_window = Window.partitionBy(*sort_cols, *df.drop(*sort_cols).columns).orderBy(
        number
    )
    return (
        df.repartitionByRange(*repartition_args)
        .withColumn("_copy_no", row_number().over(dedup_window))
        .filter(col("_copy_no") == 1)
        .drop("_copy_no")
        .sortWithinPartitions(*sort_cols)
    )
