-- All stored records, tagged with their kind.
-- uses: stored_levels, stored_orders
SELECT
    kind, provider, symbol, seq, data_pos, msg_type, ts, side,
    coalesce(level_pos, 0) AS level_pos,
    price, qty, order_id, order_ts, checksum, ask, ask_qty, bid, bid_qty, price_change, change_pct,
    last_price, vwap, open_price, high, low, close_price, volume
FROM (
    SELECT 'tick' AS kind, * FROM ticks
    UNION ALL BY NAME
    SELECT 'trade' AS kind, * FROM trades
    UNION ALL BY NAME
    SELECT 'candle' AS kind, * FROM candles
    UNION ALL BY NAME
    SELECT 'book' AS kind, * EXCLUDE (entry), entry.price, entry.qty
    FROM stored_levels
    WHERE entry IS NOT NULL
    UNION ALL BY NAME
    SELECT
        'order' AS kind, * EXCLUDE (entry),
        entry.limit_price AS price, entry.order_qty AS qty, entry.order_id, entry.order_ts
    FROM stored_orders
    WHERE entry IS NOT NULL
)
