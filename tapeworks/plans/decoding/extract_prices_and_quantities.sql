-- The compact price and quantity texts of every message.
-- uses: text_frames
SELECT
    provider, symbol, feed_type, seq,
    regexp_extract_all(raw, '"p":"([^"]*)"', 1)[1] AS price_text,
    regexp_extract_all(raw, '"q":"([^"]*)"', 1)[1] AS qty_text
FROM text_frames
