-- Configured feeds against delivering ones.
-- uses: text_frames, governing_configs
SELECT
    provider, symbol, feed_type,
    count(seq) AS n_messages,
    max(recv_ts) AS last_recv_ts,
    CASE
        WHEN count(config_id) = 0 THEN 'unsubscribed'
        WHEN n_messages = 0 THEN 'silent'
        WHEN last_recv_ts < (SELECT max(recv_ts) FROM text_frames) - INTERVAL 6 HOUR THEN 'stale'
        ELSE 'live'
    END AS status
FROM text_frames FULL JOIN governing_configs USING (provider, symbol, feed_type)
GROUP BY provider, symbol, feed_type
