-- If each feed's loads land in seq order, the stream numbers them as the batch job does.
-- uses: assign_segments
SELECT * FROM assign_segments
