"""Helpers for building input table rows and converting them between Python, Parquet and Spark."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeworks.schemas import OPTIONAL_TABLES, TABLE_SCHEMAS

START = datetime(2025, 3, 30, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS[OPTIONAL_TABLES.get(table_name, table_name)])
    )
    return pa.Table.from_pylist(list(rows), schema)


def spark_table(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each given table in ``data_dir``, using an atomic rename."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_path = table_dir / ".draft"
        pq.write_table(arrow_table(table_name, rows), temp_path)
        temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of an input table as dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def frame(
    seq: int, raw: str | None, feed_type: str = "book", **overrides: object
) -> dict:
    """Build a text frame for the default instrument, received ``seq`` seconds after ``START``."""
    defaults = {
        "provider": "north",
        "symbol": "AAA/ZUD",
        "frame_kind": "text",
        "recv_ts": at(seq),
    }
    return {**defaults, "feed_type": feed_type, "seq": seq, "raw": raw, **overrides}


def config(
    config_id: int = 1, feeds: Iterable[str] = ("book raw",), **overrides: object
) -> dict:
    """Build a valid config for the default instrument. Feeds have the form "<feed type> <mode>"."""
    data = [dict(zip(("feed_type", "mode"), feed.split())) for feed in feeds]
    return {
        "config_id": config_id,
        "provider": "north",
        "markets": ["crypto"],
        "log_location": "logs/north.log",
        "db_location": "stores/north",
        "reconnect_delay_secs": 5,
        "max_reconnect_attempts": 5,
        "buffer_capacity": 1000,
        "buffer_swap_trigger": 0.8,
        "r2_bucket": "cold",
        "r2_upload_schedule": "weekly",
        "symbols": [{"symbol": "AAA/ZUD", "data": data}],
        **overrides,
    }


def capability(provider: str = "north", **overrides: object) -> dict:
    """Build a capabilities row for a provider that supports all feed types and full replay."""
    return {
        "provider": provider,
        "feed_types": ["trades", "book", "candles", "orders", "ticks"],
        "markets": ["crypto"],
        "replay_level": "TickBookTradeAndOrder",
        "resolution": "Microsecond",
        **overrides,
    }


def stored(seq: int, seconds: float, symbol: str = "AAA/ZUD", **values: object) -> dict:
    """Build a row for one of the stored tables."""
    key_fields = {"provider": "north", "symbol": symbol, "seq": seq, "data_pos": 0}
    return {**key_fields, "ts": at(seconds), **values}


def trade_frame(
    seq: int, *event_times: datetime, qty: float = 1.0, **overrides: object
) -> dict:
    """Build a frame with one trade per event time."""
    data = [
        {"symbol": "AAA/ZUD", "price": 1, "qty": qty, "timestamp": t.isoformat()}
        for t in event_times
    ]
    raw = json.dumps({"channel": "trade", "type": "update", "data": data})
    return frame(seq, raw, "trades", **overrides)


def log(
    *entries: tuple[float, str], feed_type: str = "Book", log_id: int = 1
) -> list[dict]:
    """Build one log's rows for the default instrument from ``(seconds, message)`` pairs."""

    def format_line(seconds: float, message: str) -> str:
        level = {"st": "INFO", "re": "WARN"}.get(message[:2], "ERROR")
        timestamp = f"{at(seconds):%Y-%m-%d %H:%M:%S}"
        return f"[{timestamp}] [{level}] north | AAA/ZUD | {feed_type} | {message}"

    return [
        {
            "log_id": log_id,
            "line_no": line_no,
            "utc_offset_min": 0,
            "line": format_line(*entry),
        }
        for line_no, entry in enumerate(entries, 1)
    ]


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite files with zeros so that reading them inside the block fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def simulate_crash_before_commit(output_dir: Path, load_id: int) -> None:
    """Delete a load's checkpoint commit files to simulate a crash between write and commit."""
    for path in (output_dir / "progress" / "commits").glob(f"*{load_id}*"):
        path.unlink()
