-- The candle messages.
-- uses: text_frames
SELECT * FROM text_frames WHERE feed_type = 'candles'
