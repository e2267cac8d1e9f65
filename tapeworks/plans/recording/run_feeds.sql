-- What the recorder stores for each subscription.
-- uses: expand_subscriptions, text_frames, all_records, rejected_frames
WITH routed AS (
    SELECT provider, symbol, feed_type, count(*) AS n, max(seq) AS last_seq
    FROM text_frames
    GROUP BY ALL
),
decoded (provider, symbol, feed_type, n) AS (
    SELECT provider, feed_symbol, feed_type, count(*) FROM all_records GROUP BY ALL
),
rejected AS (SELECT provider, symbol, feed_type, count(*) AS n FROM rejected_frames GROUP BY ALL)
SELECT
    provider, symbol, feed_type, mode,
    coalesce(routed.n, 0) AS n_frames,
    last_seq,
    coalesce(if(mode = 'raw', routed.n, decoded.n), 0) AS n_stored,
    coalesce(if(mode = 'raw', 0, rejected.n), 0) AS n_rejected
FROM expand_subscriptions
LEFT JOIN routed USING (provider, symbol, feed_type)
LEFT JOIN decoded USING (provider, symbol, feed_type)
LEFT JOIN rejected USING (provider, symbol, feed_type)
