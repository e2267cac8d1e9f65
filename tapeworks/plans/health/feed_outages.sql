-- Runs of down events. The events of a run have the same number of up events before them.
-- uses: feed_states
SELECT
    provider, symbol, feed_type,
    row_number() OVER (PARTITION BY provider, symbol, feed_type ORDER BY ups) AS outage_no,
    min(ts) AS start_ts,
    arg_min(event, n) AS cause,
    count(*) FILTER (event = 'reconnecting') AS n_attempts,
    bool_or(event = 'reconnect_failed') AS gave_up,
    arg_max_null(next_ts, n) AS end_ts,
    arg_max_null(next_event, n) AS ended_by,
    date_diff('second', start_ts, end_ts) AS down_secs
FROM (
    SELECT *, sum(is_up::INT) OVER (PARTITION BY provider, symbol, feed_type ORDER BY n) AS ups
    FROM feed_states
)
WHERE NOT is_up
GROUP BY provider, symbol, feed_type, ups
