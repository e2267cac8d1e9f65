-- The levels resting at noon on 29 March 2025.
-- uses: stored_levels
SELECT provider, symbol, side, entry.price, entry.qty, seq AS last_seq
FROM stored_levels AS l
WHERE ts <= TIMESTAMPTZ '2025-03-29 12:00:00Z'
    AND isfinite(entry.price) AND isfinite(entry.qty)
    AND NOT EXISTS (
        SELECT 1
        FROM book_messages AS s
        WHERE s.provider = l.provider AND s.symbol = l.symbol AND s.msg_type = 'snapshot'
            AND s.ts <= TIMESTAMPTZ '2025-03-29 12:00:00Z'
            AND (s.seq, s.data_pos) > (l.seq, l.data_pos)
    )
QUALIFY entry.qty > 0 AND 1 = row_number() OVER (
    PARTITION BY provider, symbol, side, entry.price
    ORDER BY seq DESC, data_pos DESC, level_pos DESC
)
