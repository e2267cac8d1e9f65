"""Binary capture files, named ``<feed type>_<symbol without its slash>_<flush time>.bin``."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    first,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    replace,
    sha2,
    size,
    substring_index,
    timestamp_millis,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tapeworks.functions.times import instant
from tapeworks.scaling.lookup import Lookup
from tapeworks.scaling.rows import union_all
from tapeworks.scaling.running import FrameBounds, total
from tapeworks.scaling.slices import Slices
from tapeworks.schemas import FEED_KEY, FEED_TYPES
from tapeworks.session import checkpoint, get_shuffle_partitions
from tapeworks.storage.folder import Folder
from tapeworks.storage.table import Table
from tapeworks.tasks.capture_files import (
    DECODED_TYPE,
    LISTING_SCHEMA,
    FILE_CONTENT_SCHEMA,
    SEGMENT_FOLDER_PATTERN,
    decode_all,
    list_folders,
    read_files,
)

_FILE_NAME_PATTERN = rf"(?s)\A({'|'.join(FEED_TYPES)})_(.+)_([0-9]{{1,13}})\.bin\z"


def capture_manifest(spark: SparkSession, folder: str) -> Table:
    """Return the manifest table listing the active capture files under ``<folder>/files``."""
    return Table(spark, f"{folder}/manifest")


class CaptureFolder:
    """Lists and reads all files under a folder, including empty and hidden ones.

    Files written by this library are included only if they appear in its manifest, because
    extending a segment leaves a stale file behind.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._uri = Folder(spark, folder).uri().rstrip("/")
        if capture_manifest(spark, unquote(self._uri)).exists():
            self._uri += "/files"
        elif not Folder(spark, folder).exists():
            raise FileNotFoundError(f"there is no folder {folder}")

    def list_files(self) -> DataFrame:
        """Return the ``relative_path`` and ``n_bytes`` of each file."""
        files = _list_files(self._spark, self._uri)
        output_dir, in_files_dir, subfolder = f"{unquote(self._uri)}/".rpartition(
            "/files/"
        )
        if (
            in_files_dir
            and (manifest := capture_manifest(self._spark, output_dir)).exists()
        ):
            active_paths = manifest.read().selectExpr(
                "relative_path AS path", "true AS is_listed"
            )
            files = files.withColumn("path", concat(lit(subfolder), "relative_path"))
            files = Lookup(active_paths, ["path"]).join(files, "left", spread_by="path")
            files = files.where(
                isnotnull("is_listed") | ~col("path").rlike(SEGMENT_FOLDER_PATTERN)
            )
        return files.select("relative_path", "n_bytes")

    def read(self, listing: DataFrame, provider: Column | str) -> DataFrame:
        """Read each file up to its listed size, returning rows with the ``segment_files`` schema.

        Capture files do not record their provider, so the caller supplies it as a name or as an
        expression over the ``file_path`` column.
        """
        read_fn = partial(read_files, root_uri=self._uri)
        contents = _repartition_paths(listing).mapInArrow(
            read_fn, from_arrow_schema(FILE_CONTENT_SCHEMA)
        )
        file_path = concat(lit(f"{unquote(self._uri)}/"), "relative_path")
        return contents.withColumn("file_path", file_path).select(
            "file_path", lit(provider).alias("provider"), "file_bytes"
        )


def _list_files(spark: SparkSession, uri: str) -> DataFrame:
    """List files breadth-first on the executors. Spark's listing skips empty and hidden files."""
    root = spark.sql("SELECT '' AS relative_path, true AS is_folder, 0L AS n_bytes")
    levels = [root]
    list_fn = partial(list_folders, root_uri=uri)
    while not (folders := levels[-1].where("is_folder")).isEmpty():
        levels.append(
            checkpoint(
                _repartition_paths(folders).mapInArrow(
                    list_fn, from_arrow_schema(LISTING_SCHEMA)
                )
            )
        )
    return union_all(levels).where("NOT is_folder")


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition paths for full parallelism. The rows are small, but each triggers slow I/O."""
    return paths.repartition(
        get_shuffle_partitions(paths.sparkSession), "relative_path"
    )


def _parse_capture_path(path: str) -> tuple[Column, Column, Column, Column]:
    """Parse a path column into file name, feed type, bare symbol (no slash) and flush time."""
    file_name = substring_index(path, "/", -1)
    feed_type, bare_symbol, flush_ms = (
        regexp_extract(file_name, _FILE_NAME_PATTERN, i) for i in (1, 2, 3)
    )
    return (
        file_name,
        feed_type,
        bare_symbol,
        timestamp_millis(flush_ms.try_cast("bigint")),
    )


def is_named_for(
    path: str,
    symbols: Sequence[str] | None,
    start: datetime | None,
    end: datetime | None,
) -> Column:
    """Build a predicate matching file names by symbol and by flush time in ``[start, end)``.

    Passing None disables that filter. Apply it to a file listing to avoid opening other files.
    """
    _, _, bare_symbol, flush_ts = _parse_capture_path(path)
    predicate = lit(True)
    if symbols is not None:
        predicate &= bare_symbol.isin([symbol.replace("/", "") for symbol in symbols])
    if start:
        predicate &= flush_ts >= instant(start)
    if end:
        predicate &= flush_ts < instant(end)
    return predicate


def decode_captures(files: DataFrame) -> DataFrame:
    """Validate and decode each file, returning its ``messages`` or a rejection ``reason``."""
    file_name, feed_type, bare_symbol, flush_ts = _parse_capture_path("file_path")
    decoded = arrow_udf(decode_all, from_arrow_type(DECODED_TYPE))("file_bytes")
    reason = when(file_name.rlike(_FILE_NAME_PATTERN), col("decoded.damage")).otherwise(
        "bad_name"
    )
    return files.withColumn("decoded", decoded).select(
        "file_path",
        "provider",
        file_name.alias("file_name"),
        feed_type.alias("feed_type"),
        bare_symbol.alias("bare_symbol"),
        flush_ts.alias("recv_ts"),
        sha2("file_bytes", 256).alias("sha256"),
        reason.alias("reason"),
        when(reason.isNull(), col("decoded.messages")).alias("messages"),
    )


def get_rejected_captures(decoded_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their rejection reason."""
    return decoded_files.where(isnotnull("reason")).select(
        "file_path", "provider", "sha256", "reason"
    )


class SymbolResolver:
    """Resolves the slash-free symbols in file names against a table's ``symbol`` column."""

    def __init__(self, known_symbols: DataFrame) -> None:
        bare_symbol = replace("symbol", lit("/")).alias("bare_symbol")
        symbol_mapping = known_symbols.groupBy(bare_symbol).agg(
            F.min("symbol").alias("symbol")
        )
        self._symbols = Lookup(symbol_mapping, ["bare_symbol"])

    def restore(self, decoded_files: DataFrame) -> DataFrame:
        """Add the first matching ``symbol`` in sort order, falling back to the bare symbol."""
        joined = self._symbols.join(decoded_files, "left", spread_by="file_path")
        return joined.withColumn("symbol", coalesce("symbol", "bare_symbol"))


def extract_frames(decoded_files: DataFrame, known_symbols: DataFrame) -> DataFrame:
    """Explode the messages of valid files into text frames, each with its ``file_path``.

    Files are deduplicated across folders, keeping the first path in sort order. Bare symbols are
    resolved against the ``symbol`` column of ``known_symbols``. Files contain no timestamps or
    sequence numbers, so ``recv_ts`` is the flush time, and ``seq`` starts at 1 for each feed,
    ordered by flush time, path and position.
    """
    valid_files = SymbolResolver(known_symbols).restore(
        decoded_files.where(isnull("reason"))
    )
    unique_files = valid_files.groupBy(*FEED_KEY, "recv_ts", "file_name", "sha256").agg(
        F.min("file_path").alias("file_path"), first("messages").alias("messages")
    )
    return (
        Slices(valid_files, FEED_KEY, ["recv_ts", "file_path"], row_cost=64)
        .scan(unique_files, earlier=total(size("messages"), FrameBounds.BEFORE))
        .select("*", posexplode("messages").alias("place", "raw"))
        .withColumns(
            {"seq": col("earlier") + col("place") + 1, "frame_kind": lit("text")}
        )
        .select(*FEED_KEY, "seq", "recv_ts", "frame_kind", "raw", "file_path")
    )
