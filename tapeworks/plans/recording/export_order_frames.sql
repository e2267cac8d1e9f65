-- The size of each day's text export of a level 3 feed.
-- uses: orders_raw_feed
SELECT
    provider, symbol, recv_ts::DATE AS day,
    count(*) AS n_messages,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    sum(strlen(raw) + 1)::BIGINT AS n_bytes,
    sum(len(string_split(raw, chr(10))))::BIGINT AS n_line_feeds
FROM orders_raw_feed
GROUP BY ALL
