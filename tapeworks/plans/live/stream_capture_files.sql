-- The segments of the level 2 feeds. Only full ones have a file.
-- uses: record_book_segments
SELECT
    provider, symbol, segment_no, n_messages, first_seq, last_seq,
    n_messages = 800 AS is_flushed,
    if(is_flushed, file_name, NULL) AS file_name,
    if(is_flushed, n_bytes, NULL) AS n_bytes,
    if(is_flushed, sha256, NULL) AS sha256
FROM record_book_segments
