-- The counters once all frames have landed.
-- uses: segmented_messages
SELECT
    provider, symbol, feed_type,
    count(*) AS messages_total,
    count(*) // min(threshold) AS buffer_swaps_total,
    max(recv_ts) AS last_recv_ts
FROM segmented_messages
GROUP BY ALL
