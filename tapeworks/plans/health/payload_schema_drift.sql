-- Element keys that no payload schema names.
-- uses: sound_elements
SELECT
    provider, feed_type, field_name,
    count(DISTINCT (feed_symbol, seq)) AS n_frames,
    count(DISTINCT feed_symbol) AS n_symbols,
    min(recv_ts) AS first_seen,
    max(recv_ts) AS last_seen
FROM (SELECT *, unnest(json_keys(element)) AS field_name FROM sound_elements)
WHERE NOT list_contains(
    ['symbol', 'timestamp'] || CASE feed_type
        WHEN 'trades' THEN ['price', 'qty']
        WHEN 'candles' THEN ['open', 'high', 'low', 'close', 'volume']
        WHEN 'ticks' THEN [
            'ask', 'ask_qty', 'bid', 'bid_qty', 'bid_qyt', 'change', 'change_pct', 'high', 'last',
            'low', 'volume', 'vwap'
        ]
        ELSE ['bids', 'asks', 'checksum']
    END,
    field_name
)
GROUP BY ALL
