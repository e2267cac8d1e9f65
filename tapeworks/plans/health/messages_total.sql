-- Messages per feed.
-- uses: text_frames
SELECT provider, symbol, feed_type, count(*) AS messages_total FROM text_frames GROUP BY ALL
