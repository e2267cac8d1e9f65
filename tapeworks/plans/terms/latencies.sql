-- The delivery time of each element with a readable timestamp, candles aside.
-- uses: sound_elements
SELECT
    provider, feed_symbol AS symbol, feed_type, recv_ts,
    epoch_us(recv_ts) - epoch_us(ts) AS latency_us
FROM sound_elements
WHERE feed_type <> 'candles' AND ts IS NOT NULL
