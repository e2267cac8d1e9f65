-- The candles once all trade frames have landed.
-- uses: normalize_trades
SELECT
    provider, symbol, date_trunc('minute', ts) AS minute_start,
    first(price ORDER BY ts, seq, data_pos) AS open_price,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY ts, seq, data_pos) AS close_price,
    sum(qty) AS volume,
    count(*) AS n_trades
FROM normalize_trades
WHERE symbol = feed_symbol AND ts IS NOT NULL
    AND isfinite(price) AND isfinite(qty) AND price > 0 AND qty > 0
GROUP BY ALL
