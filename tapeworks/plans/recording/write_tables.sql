-- What the typed tables hold per instrument and day.
-- uses: all_records, text_frames
SELECT
    feed_type, provider, symbol, coalesce(ts, recv_ts)::DATE AS day,
    count(*) AS n_records,
    count(*) FILTER (ts IS NULL) AS n_without_ts,
    min(ts) AS min_ts,
    max(ts) AS max_ts
FROM all_records
JOIN (SELECT * RENAME (symbol AS feed_symbol) FROM text_frames)
    USING (provider, feed_symbol, feed_type, seq)
GROUP BY ALL
