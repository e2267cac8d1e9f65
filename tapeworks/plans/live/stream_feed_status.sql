-- The feeds' states once all log lines have landed.
-- uses: feed_states
SELECT
    provider, symbol, feed_type,
    arg_max(event, n) AS last_event,
    max(ts) AS last_ts,
    arg_max(is_up, n)::INT AS feed_up,
    count(*) FILTER (event = 'reconnecting') AS reconnect_attempts_total
FROM feed_states
GROUP BY ALL
