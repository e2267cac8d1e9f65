-- Every level and order resting at 03:30, 11:30 and 19:30 from 26 to 29 March 2025.
-- uses: entries_by_kind, snapshots_by_kind
WITH times AS (
    SELECT TIMESTAMPTZ '2025-03-26 03:30:00Z' + to_hours(8 * range) AS as_of FROM range(12)
),
resets AS (
    SELECT kind, provider, symbol, as_of, max([seq, data_pos]) AS reset
    FROM snapshots_by_kind JOIN times ON ts <= as_of
    GROUP BY ALL
)
SELECT kind, provider, symbol, as_of, side, price, order_id, qty, seq AS last_seq
FROM entries_by_kind
JOIN times ON ts <= as_of
LEFT JOIN resets USING (kind, provider, symbol, as_of)
WHERE reset IS NULL OR [seq, data_pos] >= reset
QUALIFY qty > 0 AND 1 = row_number() OVER (
    PARTITION BY kind, provider, symbol, as_of, order_id,
        if(kind = 'book', side, NULL), if(kind = 'book', price, NULL)
    ORDER BY seq DESC, data_pos DESC, side = 'ask' DESC, level_pos DESC
)
