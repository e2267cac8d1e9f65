-- The levels whose orders differ between one message and the next.
-- uses: numbered_order_messages, orders_after
WITH orders_before AS (SELECT * REPLACE (n + 1 AS n) FROM orders_after),
changed AS (
    SELECT DISTINCT provider, symbol, n, side, price
    FROM (
        (SELECT * FROM orders_after EXCEPT SELECT * FROM orders_before)
        UNION ALL
        (SELECT * FROM orders_before EXCEPT SELECT * FROM orders_after)
    )
)
SELECT
    provider, symbol, seq, data_pos, side, price, ts,
    count(order_id) AS n_orders,
    coalesce(sum(qty), 0) AS qty
FROM changed
JOIN numbered_order_messages USING (provider, symbol, n)
LEFT JOIN orders_after USING (provider, symbol, n, side, price)
GROUP BY ALL
