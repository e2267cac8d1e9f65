"""Level 2 or level 3 order book history that supports point-in-time queries without a full replay.

Event time is divided into periods. For each book and period with messages, the store holds their
entries and a *keyframe*: the full book state at the end of the period. A time index lists the files
of both. The book at any time is the preceding keyframe plus the entries that it does not cover:
those from later periods, and late arrivals stored after it was built.

Entries are applied in ``seq`` order, which may differ from time order, so a keyframe tracks the
entry that set each item, and the latest snapshot. It retains tombstones only from ``floor_seq`` on,
since no uncovered entry is older. A late entry below ``floor_seq`` triggers a keyframe rebuild.
"""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    dense_rank,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tapeworks.functions.times import (
    HOUR,
    MICROSECOND,
    instant,
    to_micros,
    period_index,
    period_start,
)
from tapeworks.operators.book_state import LEVELS, ORDERS
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import union_all
from tapeworks.scaling.running import Ordering, FrameBounds, lowest
from tapeworks.scaling.slices import scan_derived
from tapeworks.schemas import (
    ARRIVAL_ORDER,
    INSTRUMENT_KEY,
    MESSAGE_ROW_KEY,
    STORED_TABLES,
    TABLE_SCHEMAS,
)
from tapeworks.session import checkpoint
from tapeworks.storage.folder import Folder
from tapeworks.storage.table import Table, parquet_writer

_KINDS = {"book": LEVELS, "orders": ORDERS}
# Each index row describes a chunk: either a keyframe or one load's entries for a period.
_CHUNK = [*INSTRUMENT_KEY, "period", "load", "is_keyframe"]
_POSITION = [*ARRIVAL_ORDER, "entry_no"]
# A run is a book's consecutive keyframes that are built together from the preceding keyframe.
_RUN = [*INSTRUMENT_KEY, "run"]


class BookHistory:
    """The history of all books of one feed type, ``book`` or ``orders``, stored in a folder.

    Storage is append-only, and files become visible once the index lists them. Loads are therefore
    atomic: an interrupted load leaves the store unchanged.

    Args:
        interval: the period length. An existing store keeps the interval it was created with.
        max_late_entries: how many late entries a keyframe may leave uncovered before it is rebuilt.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed_type: str,
        interval: timedelta = HOUR,
        max_late_entries: int = 10_000,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._kind = _KINDS[feed_type]
        self._interval = (
            int(self._folder.settle("_period_us", str(to_micros(interval))))
            * MICROSECOND
        )
        self._index = Table(spark, f"{folder}/index")
        self._max_late = max_late_entries
        empty_df = spark.createDataFrame([], TABLE_SCHEMAS[STORED_TABLES[feed_type]])
        self._schema = self._entries(empty_df, load=0).schema.toNullable()

    def extend(self, messages: DataFrame) -> None:
        """Append stored messages from any time range, skipping duplicates and null timestamps."""
        load = self._index.parts.next_load()
        entries = self._entries(messages, load)
        if load:
            entries = entries.join(
                self._possible_copies(entries), MESSAGE_ROW_KEY, "left_anti"
            )
        index = new_chunks = checkpoint(self._write(entries.distinct(), "entries"))
        if load and new_chunks.isEmpty():
            return
        if load:
            index = union_all(
                [
                    new_chunks,
                    self._index.read().join(new_chunks, INSTRUMENT_KEY, "left_semi"),
                ]
            )
        index = index.withColumn(
            "step", dense_rank().over(_period_ordering().forwards())
        )
        pending = checkpoint(self._due_keyframes(index, load))
        files = self._write(self._keyframes(pending, index), "keyframes").select(
            *_CHUNK, "files"
        )
        keyframe_chunks = pending.select(*_CHUNK, "n_entries", "floor_seq").join(
            files, _CHUNK, "left"
        )
        self._index.append(union_all([new_chunks, keyframe_chunks]), load)

    def books_at(
        self, times: Sequence[datetime], instruments: DataFrame | None = None
    ) -> DataFrame:
        """Return each book's resting items after all messages at or before each ``as_of`` time.

        If given, ``instruments`` limits which books are returned and which files are read.
        """
        books = self._index.read().select(*INSTRUMENT_KEY).distinct()
        if instruments is not None:
            books = books.join(instruments, INSTRUMENT_KEY, "left_semi")
        as_of = array(*map(instant, times)).cast("array<timestamp>")
        return self.books_for(books.withColumn("as_of", explode(as_of)))

    def books_for(self, requests: DataFrame) -> DataFrame:
        """Like ``books_at``, for rows of ``provider``, ``symbol`` and ``as_of``, such as events.

        Each request reads one keyframe and its uncovered entries, regardless of history length. For
        many times in one period, a replay is cheaper. Requests are deduplicated. Those with a null,
        for an unknown book or before its first message return no rows. Other columns are ignored.
        """
        queries = requests.select(*INSTRUMENT_KEY, "as_of").dropna().distinct()
        queries = checkpoint(
            queries.withColumn("through", period_index("as_of", self._interval))
        )
        periods = queries.select(*INSTRUMENT_KEY, "through").distinct()
        index = self._index.read().join(periods, INSTRUMENT_KEY, "left_semi")
        chunks = _find_chunks_through_period(periods, index).join(
            queries, periods.columns
        )
        rows = self._read(chunks, "as_of").filter("ts <= as_of")
        kind = replace(self._kind, book=[*INSTRUMENT_KEY, "as_of"])
        return kind.still_resting(kind.merge_changes(rows))

    def coverage(self) -> DataFrame:
        """Return each book's keyframe count (one per non-empty period), span and entry count."""
        chunks = self._index.read().filter("NOT is_keyframe")
        return chunks.groupBy(*INSTRUMENT_KEY).agg(
            count_distinct("period").alias("n_keyframes"),
            period_start(F.min("period") + 1, self._interval).alias(
                "first_keyframe_ts"
            ),
            period_start(F.max("period") + 1, self._interval).alias("last_keyframe_ts"),
            F.sum("n_entries").alias("n_entries"),
        )

    def _entries(self, messages: DataFrame, load: int) -> DataFrame:
        """Return one row per valid entry and per snapshot, with the chunk key columns."""
        changes = self._kind.changes(messages.filter(isnotnull("ts")), "ts")
        period = period_index("ts", self._interval)
        chunk_columns = {"period": period, "load": lit(load), "is_keyframe": lit(False)}
        return changes.withColumns(chunk_columns)

    def _possible_copies(self, entries: DataFrame) -> DataFrame:
        """Return message keys of stored chunks overlapping the entries' periods and seq ranges."""
        bounds = F.min("seq").alias("low"), F.max("seq").alias("high")
        ranges = entries.groupBy(*INSTRUMENT_KEY, "period").agg(*bounds)
        chunks = (
            self._index.read()
            .filter("NOT is_keyframe")
            .join(ranges, [*INSTRUMENT_KEY, "period"])
        )
        overlapping = chunks.filter("floor_seq <= high AND low <= last_seq")
        return self._read(overlapping).select(*MESSAGE_ROW_KEY)

    def _write(self, rows: DataFrame, subfolder: str) -> DataFrame:
        """Write rows to new files, and return chunk metadata computed from the written data."""
        relative_path = f"{subfolder}/{uuid.uuid4().hex}"
        path = f"{self._folder.path}/{relative_path}"
        rows = rows.select(*self._schema.names)
        parquet_writer(rows, [], ["period", *INSTRUMENT_KEY, "seq"]).save(path)
        file = concat(lit(f"{relative_path}/"), "_metadata.file_name").alias("file")
        written = self._spark.read.schema(self._schema).parquet(path).select("*", file)
        return written.groupBy(*_CHUNK).agg(
            collect_set("file").alias("files"),
            count("*").alias("n_entries"),
            F.min("seq").alias("floor_seq"),
            F.max("seq").alias("last_seq"),
        )

    def _read(self, chunks: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Read the given chunks, opening only their files and avoiding directory listings."""
        chunk_lookup = Lookup(
            chunks.select(*_CHUNK, "files", *passthrough_columns), _CHUNK
        )
        files = chunk_lookup.table.select(explode("files")).distinct().collect()
        paths = [f"{self._folder.path}/{name}" for (name,) in files]
        return chunk_lookup.join(
            self._spark.read.schema(self._schema).parquet(*paths)
        ).drop("files")

    def _due_keyframes(self, index: DataFrame, load: int) -> DataFrame:
        """Return the missing and stale keyframes, each with its ``run`` and that run's ``base``.

        A keyframe's ``n_entries`` is the cumulative count of the entries it covers.
        """
        is_keyframe = col("is_keyframe")
        floor_seq = col("floor_seq")
        periods = index.groupBy(*INSTRUMENT_KEY, "period", "step").agg(
            F.sum(when(~is_keyframe, col("n_entries"))).alias("n_own"),
            F.min(when(~is_keyframe, floor_seq)).alias("first_seq"),
            F.min(when(col("load") == load, floor_seq)).alias("first_new_seq"),
            F.max("last_seq").alias("last_seq"),
            F.max(when(is_keyframe, struct("load", "n_entries", floor_seq))).alias(
                "stored"
            ),
        )
        cumulative = _period_ordering().frame(FrameBounds.THROUGH)
        following = _period_ordering().frame(FrameBounds.AFTER)
        n_entries = F.sum("n_own").over(cumulative)
        min_new_seq = F.min("first_new_seq").over(Window.partitionBy(*INSTRUMENT_KEY))
        within_late_limit = n_entries - col("stored.n_entries") <= self._max_late
        new_floor_seq = least(
            F.min("first_seq").over(following), F.max("last_seq").over(cumulative)
        )
        is_valid = within_late_limit & (col("stored.floor_seq") <= min_new_seq)
        base = when(col("holds"), struct("period", "stored.load"))
        return (
            periods.withColumns(
                {"n_entries": n_entries, "floor_seq": new_floor_seq, "holds": is_valid}
            )
            .withColumn("run", count_if("holds").over(cumulative))
            .withColumn("base", F.max(base).over(cumulative))
            .filter("holds IS NOT TRUE")
            .withColumns({"load": lit(load), "is_keyframe": lit(True)})
            .select(*_CHUNK, "step", "run", "base", "n_entries", "floor_seq")
        )

    def _keyframes(self, pending: DataFrame, index: DataFrame) -> DataFrame:
        """Build all pending keyframes in a single pass over their entries, without a replay.

        ``step`` numbers a book's periods. An entry is valid from its own step until a later entry
        for its item or a snapshot supersedes it. A tombstone also expires below ``floor_seq``.
        """
        bounds = F.min("step").alias("first_step"), F.max("step").alias("last_step")
        runs = pending.groupBy(*_RUN, "base").agg(
            F.max("period").alias("through"), *bounds
        )
        chunks = _find_chunks_for_requests(runs, index).withColumn(
            "step", greatest("step", "first_step")
        )
        item_key = [*_RUN, *self._kind.identity]
        entries = (
            self._read(chunks, "run", "step", "last_step")
            .groupBy(*item_key, "step", "last_step")
            .agg(F.max(struct(*_POSITION, "ts", *self._kind.details)).alias("last"))
            .select(*item_key, "step", "last_step", "last.*")
            .withColumn(
                "outdone",
                F.min("step").over(
                    Ordering(item_key, _POSITION).frame(FrameBounds.AFTER)
                ),
            )
        )
        floor_markers = pending.selectExpr(
            *_RUN, "floor_seq AS seq", "step AS floor_step"
        )
        entries_with_expiry = scan_derived(
            union_all([entries, floor_markers]),
            _RUN,
            [*_POSITION, "floor_step"],
            cleared=lowest(when(isnull("entry_no"), col("step")), FrameBounds.AFTER),
            settled=lowest("floor_step", FrameBounds.AFTER),
        )
        tombstone_expiry = when(col(self._kind.quantity) <= 0, col("settled"))
        end_step = least("outdone", "cleared", tombstone_expiry, col("last_step") + 1)
        live_entries = entries_with_expiry.filter(end_step > col("step"))
        rows = live_entries.withColumn("step", explode(sequence("step", end_step - 1)))
        return Lookup(pending.select(*_CHUNK, "step"), [*INSTRUMENT_KEY, "step"]).join(
            rows
        )


def _period_ordering() -> Ordering:
    return Ordering(INSTRUMENT_KEY, ["period"])


def _find_chunks_for_requests(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Find each request's ``base`` keyframe, if any, and uncovered entries up to ``through``."""
    period = col("period")
    load = col("load")
    base = col("base")
    is_covered = base.isNotNull() & (period <= base["period"]) & (load <= base["load"])
    is_base = (period == base["period"]) & (load == base["load"])
    is_delta = (period <= col("through")) & ~is_covered
    is_needed = when(col("is_keyframe"), is_base).otherwise(is_delta)
    return requests.join(index, INSTRUMENT_KEY).filter(is_needed)


def _find_chunks_through_period(periods: DataFrame, index: DataFrame) -> DataFrame:
    """Find the preceding keyframe and its uncovered entries for each book and ``through`` period.

    Every period with entries has a keyframe, so only the period's own entries and late arrivals are
    uncovered. Only chunks that are late for some keyframe are joined to all of a book's requests.
    """
    period = col("period")
    load = col("load")
    base = col("base")
    keyframes = index.filter("is_keyframe")
    entries = index.filter("NOT is_keyframe")
    period_key = [*INSTRUMENT_KEY, "period"]
    latest_keyframes = keyframes.groupBy(*period_key).agg(F.max(load).alias("built"))

    preceding = (
        _period_ordering().forwards().rangeBetween(Window.unboundedPreceding, -1)
    )
    keyframe = when(isnotnull("built"), struct(period, col("built").alias("load")))
    requests = (
        union_all([latest_keyframes, periods.withColumn("period", col("through"))])
        .select(*periods.columns, F.max(keyframe).over(preceding).alias("base"))
        .filter(isnotnull("through"))
    )
    covered_up_to = least(
        "built", F.min("built").over(_period_ordering().frame(FrameBounds.AFTER))
    )
    coverage = latest_keyframes.select(
        *period_key, covered_up_to.alias("covered_up_to")
    )
    late_chunks = entries.join(coverage, period_key).filter("load > covered_up_to")
    chunk_dfs = [
        requests.select(*periods.columns, "base.*").join(
            keyframes, [*period_key, "load"]
        ),
        periods.withColumn("period", col("through")).join(entries, period_key),
        requests.join(late_chunks, INSTRUMENT_KEY).filter(
            (period <= base["period"]) & (load > base["load"])
        ),
    ]
    return union_all(chunks.select(*_CHUNK, "files", "through") for chunks in chunk_dfs)
