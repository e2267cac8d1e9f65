"""The data model: key columns, allowed values and the schemas of the input tables."""

# Key columns that identify a feed, an instrument and a stored message row.
FEED_KEY = ["provider", "symbol", "feed_type"]
INSTRUMENT_KEY = ["provider", "symbol"]
MESSAGE_ROW_KEY = ["provider", "symbol", "seq", "data_pos"]

# Sort orders for the rows of one feed or instrument.
ARRIVAL_ORDER = ["seq", "data_pos"]
EVENT_ORDER = ["ts", "seq", "data_pos"]
LOG_ORDER = ["ts", "log_id", "line_no"]

# Allowed values in a collector's configuration.
FEED_TYPES = ["trades", "book", "candles", "orders", "ticks"]
MARKETS = ["crypto", "futures", "forex", "equities"]
MODES = ["normalized", "raw"]
SCHEDULES = ["daily", "weekly", "monthly"]

# Maps each feed type to the table that stores its decoded messages.
STORED_TABLES = {
    "trades": "trades",
    "book": "book_messages",
    "candles": "candles",
    "orders": "order_messages",
    "ticks": "ticks",
}

# Optional capture tables in a data folder, each mapped to the table whose schema it shares.
OPTIONAL_TABLES = {
    "watched_frames": "frames",
    "checked_book_messages": "book_messages",
    "checked_order_messages": "order_messages",
}

_MESSAGE_HEADER = """
    provider string, symbol string, seq bigint, data_pos int, msg_type string, ts timestamp
"""
_LEVELS = "array<struct<price double, qty double>>"
_ORDERS = "array<struct<order_id string, limit_price double, order_qty double, order_ts timestamp>>"

TABLE_SCHEMAS = {
    "frames": """
        provider string, symbol string, feed_type string, seq bigint, recv_ts timestamp,
        frame_kind string, raw string
    """,
    "segment_files": "file_path string, provider string, file_bytes binary",
    "log_lines": "log_id bigint, line_no bigint, utc_offset_min int, line string",
    "feed_configs": """
        config_id bigint, provider string, markets array<string>, log_location string,
        db_location string, reconnect_delay_secs bigint, max_reconnect_attempts bigint,
        buffer_capacity bigint, buffer_swap_trigger float, r2_bucket string,
        r2_upload_schedule string,
        symbols array<struct<symbol string, data array<struct<feed_type string, mode string>>>>
    """,
    "capabilities": """
        provider string, feed_types array<string>, markets array<string>, replay_level string,
        resolution string
    """,
    "trades": f"{_MESSAGE_HEADER}, price double, qty double",
    "ticks": f"""
        {_MESSAGE_HEADER}, ask double, ask_qty double, bid double, bid_qty double,
        price_change double, change_pct double, high double, last_price double, low double,
        volume double, vwap double
    """,
    "book_messages": f"{_MESSAGE_HEADER}, bids {_LEVELS}, asks {_LEVELS}, checksum bigint",
    "order_messages": f"{_MESSAGE_HEADER}, bids {_ORDERS}, asks {_ORDERS}, checksum bigint",
    "candles": f"""
        {_MESSAGE_HEADER}, open_price double, high double, low double, close_price double,
        volume double
    """,
}
