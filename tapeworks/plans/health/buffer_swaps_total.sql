-- Filled segments per feed.
-- uses: segmented_messages
SELECT
    provider, symbol, feed_type,
    count(*) FILTER (segment_pos = threshold - 1) AS buffer_swaps_total
FROM segmented_messages
GROUP BY ALL
