-- What the consumer of all feeds ends up with.
-- uses: text_frames
SELECT * FROM text_frames
