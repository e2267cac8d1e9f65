-- Prices from the trades and ticks on offer, each in its provider's own format.
-- uses: normalize_trades, normalize_ticks
WITH prices AS (
    SELECT provider, feed_symbol, 'trades' AS feed_type, seq, data_pos, symbol, ts, price, qty
    FROM normalize_trades
    WHERE (provider = 'brimtally') = (msg_type IS NULL)
    UNION ALL
    SELECT provider, feed_symbol, 'ticks', seq, data_pos, symbol, ts, last_price, NULL
    FROM normalize_ticks
)
SELECT prices.*
FROM prices JOIN capabilities USING (provider)
WHERE list_contains(feed_types, feed_type)
