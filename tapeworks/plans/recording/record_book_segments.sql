-- The capture files of the level 2 feeds. Their content is put together in hexadecimal.
-- uses: book_raw_feed
WITH placed AS (
    SELECT
        *,
        (row_number() OVER (PARTITION BY provider, symbol ORDER BY seq) - 1) // 800 AS segment_no,
        [printf('%02x', (strlen(raw) >> shift) & 255) FOR shift IN range(0, 64, 8)] AS length_bytes
    FROM book_raw_feed
),
segments AS (
    SELECT
        provider, symbol, segment_no,
        count(*) AS n_messages,
        min(seq) AS first_seq,
        max(seq) AS last_seq,
        floor(epoch_us(arg_max(recv_ts, seq)) / 1000)::BIGINT AS flush_ms,
        string_agg(array_to_string(length_bytes, '') || hex(raw), '' ORDER BY seq) AS body
    FROM placed
    GROUP BY ALL
),
files AS (
    SELECT
        *,
        unhex(printf('%02x%02x%012x', n_messages % 256, n_messages // 256, 0) || body) AS content
    FROM segments
)
SELECT
    provider, symbol, segment_no, n_messages, first_seq, last_seq,
    'book_' || replace(symbol, '/', '') || '_' || flush_ms || '.bin' AS file_name,
    octet_length(content) AS n_bytes,
    sha256(content) AS sha256
FROM files
