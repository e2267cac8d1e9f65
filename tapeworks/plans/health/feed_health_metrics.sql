-- All five metrics per feed.
-- uses: messages_total, buffer_swaps_total, reconnect_attempts_total, feed_up, feeds_running
SELECT
    provider, symbol, feed_type,
    coalesce(messages_total, 0) AS messages_total,
    coalesce(buffer_swaps_total, 0) AS buffer_swaps_total,
    coalesce(reconnect_attempts_total, 0) AS reconnect_attempts_total,
    coalesce(feed_up, 0) AS feed_up,
    (SELECT * FROM feeds_running) AS feeds_running
FROM (SELECT * FROM messages_total NATURAL JOIN buffer_swaps_total)
FULL JOIN (SELECT * FROM reconnect_attempts_total NATURAL JOIN feed_up)
    USING (provider, symbol, feed_type)
