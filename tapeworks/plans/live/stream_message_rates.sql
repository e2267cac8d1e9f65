-- Traffic per five-minute window once all frames have landed.
SELECT
    provider, feed_type, window_start,
    count(raw) FILTER (frame_kind = 'text') AS n_messages,
    coalesce(sum(strlen(raw)) FILTER (frame_kind = 'text'), 0)::BIGINT AS raw_bytes,
    count(*) FILTER (frame_kind = 'error') AS n_errors
FROM (
    SELECT DISTINCT *, date_trunc('minute', recv_ts) - to_minutes(unnest(range(5))) AS window_start
    FROM frames
)
GROUP BY ALL
