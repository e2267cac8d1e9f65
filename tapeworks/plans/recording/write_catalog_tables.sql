-- Each minute's trades beside its ticks. A record without a time counts at its receipt.
-- uses: normalize_trades, normalize_ticks, text_frames
WITH records AS (
    SELECT 'trades' AS feed_type, provider, feed_symbol, seq, symbol, ts, price FROM normalize_trades
    UNION ALL
    SELECT 'ticks', provider, feed_symbol, seq, symbol, ts, ask FROM normalize_ticks
)
SELECT
    provider, symbol, date_trunc('minute', coalesce(ts, recv_ts)) AS minute_start,
    count(*) FILTER (feed_type = 'trades') AS n_trades,
    max(price) FILTER (feed_type = 'trades') AS high,
    count(*) FILTER (feed_type = 'ticks') AS n_ticks,
    max(price) FILTER (feed_type = 'ticks') AS highest_ask
FROM records
JOIN (SELECT provider, symbol AS feed_symbol, feed_type, seq, recv_ts FROM text_frames)
    USING (provider, feed_symbol, feed_type, seq)
GROUP BY ALL
HAVING n_trades > 0
