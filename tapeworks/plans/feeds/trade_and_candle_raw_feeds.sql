-- Trade and candle messages of the symbols that any provider records raw.
-- uses: text_frames, listings
SELECT *
FROM text_frames
SEMI JOIN (SELECT * FROM listings WHERE mode = 'raw') USING (symbol, feed_type)
WHERE feed_type IN ('trades', 'candles')
