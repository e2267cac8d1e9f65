-- The trade messages.
-- uses: text_frames
SELECT * FROM text_frames WHERE feed_type = 'trades'
