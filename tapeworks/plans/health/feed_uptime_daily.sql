-- Seconds observed and seconds up, per feed and day.
-- uses: feed_states, read_feed_log
WITH spans AS (
    SELECT *, coalesce(next_ts, (SELECT max(ts) FROM read_feed_log)) AS until FROM feed_states
),
pieces AS (
    SELECT
        *,
        date_diff('second', greatest(ts, midnight), least(until, midnight + INTERVAL 1 DAY)) AS secs
    FROM spans, generate_series(date_trunc('day', ts), until, INTERVAL 1 DAY) AS days (midnight)
)
SELECT
    provider, symbol, feed_type, midnight::DATE AS day,
    sum(secs)::BIGINT AS observed_secs,
    sum(secs * is_up::INT)::BIGINT AS up_secs,
    up_secs / observed_secs AS availability
FROM pieces
WHERE secs > 0
GROUP BY provider, symbol, feed_type, midnight
