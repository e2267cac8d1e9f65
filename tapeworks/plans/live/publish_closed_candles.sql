-- The candles that all landed frames close, and the trades that were out of time.
-- uses: normalize_trades, text_frames
WITH judged AS (
    SELECT
        t.*,
        date_trunc('minute', ts) AS minute_start,
        abs(epoch_us(ts) - epoch_us(recv_ts)) <= 60000000 AS is_timely
    FROM normalize_trades AS t JOIN text_frames USING (provider, symbol, seq)
    WHERE feed_type = 'trades' AND t.symbol = feed_symbol AND ts IS NOT NULL
        AND isfinite(price) AND isfinite(qty) AND price > 0 AND qty > 0
)
SELECT
    provider, symbol, minute_start,
    first(price ORDER BY ts, seq, data_pos) FILTER (is_timely) AS open_price,
    max(price) FILTER (is_timely) AS high,
    min(price) FILTER (is_timely) AS low,
    last(price ORDER BY ts, seq, data_pos) FILTER (is_timely) AS close_price,
    sum(qty) FILTER (is_timely) AS volume,
    count(*) FILTER (is_timely) AS n_trades,
    count(*) FILTER (NOT is_timely) AS n_set_aside
FROM judged
WHERE NOT is_timely
    OR minute_start + INTERVAL 3 MINUTE <= (SELECT max(ts) FROM judged WHERE is_timely)
GROUP BY ALL
