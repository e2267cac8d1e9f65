-- Runs of messages after each of which an order rests.
-- uses: numbered_order_messages, orders_after
WITH lives AS (
    SELECT
        provider, symbol, order_id,
        min(n) AS first_n,
        max(n) AS last_n,
        arg_min(side, n) AS side,
        arg_min(price, n) AS first_price,
        arg_min(qty, n) AS first_qty,
        arg_max(qty, n) AS last_qty
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY provider, symbol, order_id ORDER BY n) AS run
        FROM orders_after
    )
    GROUP BY provider, symbol, order_id, run
)
SELECT
    l.provider, l.symbol, order_id, s.seq AS start_seq, s.data_pos AS start_pos, s.ts AS start_ts,
    side, first_price, first_qty, last_qty,
    CASE WHEN f.n IS NULL THEN 'open' WHEN f.msg_type = 'snapshot' THEN 'snapshot' ELSE 'update' END
        AS ended_by,
    f.ts AS end_ts,
    epoch_us(f.ts) - epoch_us(s.ts) AS lifetime_us
FROM lives AS l
JOIN numbered_order_messages AS s
    ON s.provider = l.provider AND s.symbol = l.symbol AND s.n = first_n
LEFT JOIN numbered_order_messages AS f
    ON f.provider = l.provider AND f.symbol = l.symbol AND f.n = last_n + 1
