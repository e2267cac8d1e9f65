-- The full segments.
-- uses: segmented_messages
SELECT
    provider, symbol, feed_type, segment_no,
    count(*) AS n_messages,
    min(seq) AS first_seq,
    arg_min(recv_ts, seq) AS opened_ts,
    max(seq) AS last_seq,
    arg_max(recv_ts, seq) AS flushed_ts,
    sum(strlen(raw))::BIGINT AS raw_bytes
FROM segmented_messages
GROUP BY provider, symbol, feed_type, segment_no, threshold
HAVING count(*) = threshold
