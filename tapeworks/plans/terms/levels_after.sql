-- The whole book after each message n, with a row per resting level.
-- uses: stored_levels, numbered_book_messages
WITH settings AS (
    SELECT
        provider, symbol, side, entry.price, n, stop_n,
        last(entry.qty ORDER BY level_pos) AS qty
    FROM stored_levels JOIN numbered_book_messages USING (provider, symbol, seq, data_pos)
    WHERE isfinite(entry.price) AND isfinite(entry.qty)
    GROUP BY ALL
)
SELECT provider, symbol, unnest(range(n, least(next_n, stop_n))) AS n, side, price, qty
FROM (
    SELECT *, lead(n) OVER (PARTITION BY provider, symbol, side, price ORDER BY n) AS next_n
    FROM settings
)
WHERE qty > 0
