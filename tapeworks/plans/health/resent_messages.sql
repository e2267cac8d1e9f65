-- Envelopes with data that repeat an earlier text of their feed.
-- uses: text_frames, sound_elements
SELECT
    provider, symbol, feed_type, seq,
    first(seq) OVER same_text AS first_seq,
    row_number() OVER same_text - 1 AS copy_no,
    epoch_us(recv_ts) - epoch_us(first(recv_ts) OVER same_text) AS delay_us
FROM text_frames
SEMI JOIN (SELECT provider, feed_symbol AS symbol, feed_type, seq FROM sound_elements)
    USING (provider, symbol, feed_type, seq)
WINDOW same_text AS (PARTITION BY provider, symbol, feed_type, raw ORDER BY seq)
QUALIFY copy_no > 0
