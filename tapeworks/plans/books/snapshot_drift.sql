-- The book before each snapshot against the book after it.
-- uses: numbered_book_messages, levels_after
WITH compared AS (
    SELECT provider, symbol, n, was.qty AS old_qty, stays.qty AS new_qty
    FROM (SELECT * REPLACE (n + 1 AS n) FROM levels_after) AS was
    FULL JOIN levels_after AS stays USING (provider, symbol, n, side, price)
)
SELECT
    provider, symbol, seq, data_pos, ts,
    count(*) FILTER (old_qty = new_qty) AS n_same,
    count(*) FILTER (old_qty <> new_qty) AS n_changed,
    count(new_qty) FILTER (old_qty IS NULL) AS n_missing,
    count(old_qty) FILTER (new_qty IS NULL) AS n_stale
FROM numbered_book_messages LEFT JOIN compared USING (provider, symbol, n)
WHERE msg_type = 'snapshot' AND n > 1
GROUP BY ALL
