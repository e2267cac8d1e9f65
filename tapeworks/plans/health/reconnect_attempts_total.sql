-- Reconnect attempts per logged feed.
-- uses: read_feed_log
SELECT
    provider, symbol, feed_type,
    count(*) FILTER (event = 'reconnecting') AS reconnect_attempts_total
FROM read_feed_log
GROUP BY ALL
