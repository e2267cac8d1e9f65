-- The level 2 books once all frames have landed.
-- uses: normalize_book, sound_elements
SELECT provider, symbol, side, price, qty, seq AS last_seq
FROM normalize_book AS l
WHERE symbol = feed_symbol
    AND isfinite(price) AND isfinite(qty)
    AND NOT EXISTS (
        SELECT 1
        FROM sound_elements AS s
        WHERE s.provider = l.provider AND s.feed_symbol = l.symbol AND s.symbol = l.symbol
            AND s.feed_type = 'book' AND s.msg_type = 'snapshot'
            AND (s.seq, s.data_pos) > (l.seq, l.data_pos)
    )
QUALIFY qty > 0 AND 1 = row_number() OVER (
    PARTITION BY provider, symbol, side, price ORDER BY seq DESC, data_pos DESC, level_pos DESC
)
