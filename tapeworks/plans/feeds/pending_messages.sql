-- The messages after each feed's last full segment.
-- uses: segmented_messages
SELECT
    provider, symbol, feed_type, threshold,
    count(*) FILTER (is_pending) AS n_pending,
    coalesce(sum(strlen(raw)) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
    min(seq) FILTER (is_pending) AS first_pending_seq,
    min(recv_ts) FILTER (is_pending) AS oldest_recv_ts
FROM (
    SELECT
        *,
        segment_no = count(*) OVER (PARTITION BY provider, symbol, feed_type) // threshold
            AS is_pending
    FROM segmented_messages
)
GROUP BY ALL
