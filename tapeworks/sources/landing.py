"""Read and write frames in a collector's landing folder, as JSON Lines or Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, to_json, when
from pyspark.sql.types import StructType

from tapeworks.functions.logic import all_of
from tapeworks.functions.text import parse_strict_json
from tapeworks.scaling.rows import with_costly_columns
from tapeworks.schemas import FEED_KEY, TABLE_SCHEMAS
from tapeworks.sources.tables import file_stream

FORMATS = ("json", "parquet")

_REQUIRED_COLUMNS = [*FEED_KEY, "seq", "recv_ts", "frame_kind"]
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Landing:
    """The parsed records of a landing folder, or of a single load from it.

    Attributes:
        rows: records with a ``fits`` validity flag. Valid records are in the ``frame`` column
            and malformed ones in ``misfit``.
    """

    rows: DataFrame

    @property
    def frames(self) -> DataFrame:
        """The records that match the frames schema, including all frame kinds and duplicates."""
        return self.rows.filter("fits").select("frame.*")

    @property
    def misfits(self) -> DataFrame:
        """The ``file_path`` and ``line`` of each malformed record."""
        return self.rows.filter("NOT fits").select("misfit.*")


def read_landing(
    spark: SparkSession, folder: str, file_format: str = "json", stream: bool = False
) -> Landing:
    """Read a landing folder with the frames schema, as a batch or a stream with no rate limit."""
    if file_format not in FORMATS:
        raise ValueError(f"file format must be one of {FORMATS}, got {file_format!r}")
    schema = StructType.fromDDL(TABLE_SCHEMAS["frames"])
    reader = file_stream(spark, whole_loads=True) if stream else spark.read
    file_path = col("_metadata.file_path")
    if file_format == "json":
        lines = reader.text(folder).select(file_path, col("value").alias("line"))
        records = with_costly_columns(lines, frame=parse_strict_json("line", schema))
    else:
        frame = struct(*schema.names)
        line = to_json(frame, _JSON_OPTIONS).alias("line")
        records = (
            reader.schema(schema)
            .parquet(folder)
            .select(file_path, line, frame.alias("frame"))
        )
    is_valid = all_of(isnotnull(f"frame.{name}") for name in _REQUIRED_COLUMNS)
    malformed_record = when(~is_valid, struct("file_path", "line"))
    return Landing(
        records.select(
            is_valid.alias("fits"), "frame", malformed_record.alias("misfit")
        )
    )


def land_frames(frames: DataFrame, folder: str, file_format: str = "json") -> None:
    """Append frames to a landing folder, in files that ``read_landing`` reads back losslessly."""
    frames.write.format(file_format).options(**_JSON_OPTIONS).mode("append").save(
        folder
    )
