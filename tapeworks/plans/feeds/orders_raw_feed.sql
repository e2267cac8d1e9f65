-- The level 3 messages.
-- uses: text_frames
SELECT * FROM text_frames WHERE feed_type = 'orders'
