-- What the raw store holds per feed and day.
-- uses: segmented_messages, listings
SELECT
    provider, symbol, feed_type, recv_ts::DATE AS day,
    count(*) AS n_messages,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    min(segment_no) AS first_segment,
    max(segment_no) AS last_segment,
    sum(strlen(raw))::BIGINT AS raw_bytes
FROM segmented_messages
SEMI JOIN (SELECT * FROM listings WHERE mode = 'raw') USING (provider, symbol, feed_type)
GROUP BY ALL
