-- Where each subscription is recorded, and what lies there.
-- uses: run_feeds, segmented_messages, governing_configs
WITH segments AS (
    SELECT provider, symbol, feed_type, 'raw' AS mode, count(*) AS n, max(seq) AS last_segment_seq
    FROM segmented_messages
    WHERE segment_pos = 0
    GROUP BY ALL
)
SELECT
    run_feeds.provider, symbol, feed_type, mode, config_id, db_location, log_location, n_stored,
    coalesce(n, 0) AS n_segments,
    last_segment_seq,
    true AS logged
FROM run_feeds
JOIN governing_configs USING (provider, symbol, feed_type)
LEFT JOIN segments USING (provider, symbol, feed_type, mode)
JOIN feed_configs USING (config_id)
