-- Pauses of more than 30 minutes, and their overlap with down states.
-- uses: text_frames, feed_states
WITH pauses AS (
    SELECT
        provider, symbol, feed_type,
        recv_ts AS start_ts,
        lead(recv_ts) OVER (PARTITION BY provider, symbol, feed_type ORDER BY recv_ts) AS end_ts,
        epoch_us(end_ts) - epoch_us(start_ts) AS silent_us
    FROM text_frames
)
SELECT
    pauses.*,
    sum(if(
        NOT is_up,
        greatest(0, epoch_us(least(end_ts, next_ts)) - epoch_us(greatest(start_ts, ts))),
        0
    ))::BIGINT AS down_us
FROM pauses LEFT JOIN feed_states USING (provider, symbol, feed_type)
WHERE silent_us > 1800000000
GROUP BY ALL
