-- The orders resting at noon on 29 March 2025.
-- uses: stored_orders
SELECT
    provider, symbol, entry.order_id, side, entry.limit_price, entry.order_qty, entry.order_ts,
    seq AS last_seq
FROM stored_orders AS o
WHERE ts <= TIMESTAMPTZ '2025-03-29 12:00:00Z'
    AND entry.order_id IS NOT NULL AND isfinite(entry.limit_price) AND isfinite(entry.order_qty)
    AND NOT EXISTS (
        SELECT 1
        FROM order_messages AS s
        WHERE s.provider = o.provider AND s.symbol = o.symbol AND s.msg_type = 'snapshot'
            AND s.ts <= TIMESTAMPTZ '2025-03-29 12:00:00Z'
            AND (s.seq, s.data_pos) > (o.seq, o.data_pos)
    )
QUALIFY entry.order_qty > 0 AND 1 = row_number() OVER (
    PARTITION BY provider, symbol, entry.order_id
    ORDER BY seq DESC, data_pos DESC, side = 'ask' DESC, level_pos DESC
)
