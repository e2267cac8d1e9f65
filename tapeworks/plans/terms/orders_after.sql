-- The whole book after each message n, with a row per resting order.
-- uses: stored_orders, numbered_order_messages
WITH settings AS (
    SELECT
        provider, symbol, entry.order_id, n, stop_n, side,
        entry.limit_price AS price,
        entry.order_qty AS qty
    FROM stored_orders JOIN numbered_order_messages USING (provider, symbol, seq, data_pos)
    WHERE entry.order_id IS NOT NULL AND isfinite(price) AND isfinite(qty)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY provider, symbol, entry.order_id, n ORDER BY side = 'ask' DESC, level_pos DESC
    )
)
SELECT provider, symbol, unnest(range(n, least(next_n, stop_n))) AS n, order_id, side, price, qty
FROM (
    SELECT *, lead(n) OVER (PARTITION BY provider, symbol, order_id ORDER BY n) AS next_n
    FROM settings
)
WHERE qty > 0
