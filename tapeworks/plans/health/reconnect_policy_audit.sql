-- Each configured feed's reconnect attempts against the policy in force.
-- uses: read_feed_log, governing_configs
WITH steps AS (
    SELECT
        *,
        lag(event) OVER collector AS prior_event,
        lag(ts) OVER collector AS prior_ts,
        coalesce(ts = prior_ts AND attempt = lag(attempt) OVER collector, false) AS is_echo
    FROM read_feed_log
    WHERE event <> 'error'
    WINDOW collector AS (PARTITION BY provider, symbol, feed_type, log_id, mode ORDER BY line_no)
)
SELECT
    steps.provider, symbol, feed_type, max_reconnect_attempts, reconnect_delay_secs,
    count(*) AS n_attempts,
    count(*) FILTER (attempt > max_reconnect_attempts) AS n_over_limit,
    count(*) FILTER (
        prior_event = 'reconnecting' AND date_diff('second', prior_ts, ts) < reconnect_delay_secs
    ) AS n_too_soon,
    count(*) FILTER (max_attempts <> max_reconnect_attempts) AS n_other_limit
FROM steps
JOIN governing_configs USING (provider, symbol, feed_type)
JOIN feed_configs USING (config_id)
WHERE event = 'reconnecting' AND NOT is_echo
GROUP BY ALL
