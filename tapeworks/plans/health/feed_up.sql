-- Whether each logged feed is running.
-- uses: read_feed_log, feed_states
SELECT DISTINCT provider, symbol, feed_type, coalesce(is_up::INT, 0) AS feed_up
FROM read_feed_log
LEFT JOIN (SELECT * FROM feed_states WHERE next_ts IS NULL) USING (provider, symbol, feed_type)
