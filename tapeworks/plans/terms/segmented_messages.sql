-- Messages with their feed's threshold and their place among its segments.
-- uses: text_frames, governing_configs
SELECT * EXCLUDE (n), n // threshold AS segment_no, n % threshold AS segment_pos
FROM (
    SELECT
        text_frames.*,
        coalesce(threshold, 800) AS threshold,
        row_number() OVER (PARTITION BY provider, symbol, feed_type ORDER BY seq) - 1 AS n
    FROM text_frames LEFT JOIN governing_configs USING (provider, symbol, feed_type)
)
