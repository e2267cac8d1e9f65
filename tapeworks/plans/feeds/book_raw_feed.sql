-- The level 2 messages.
-- uses: text_frames
SELECT * FROM text_frames WHERE feed_type = 'book'
