-- The queues at the best 100 prices per side.
-- uses: order_snapshot
SELECT
    provider, symbol, order_id, side, limit_price, order_qty,
    (dense_rank() OVER best)::INT AS depth_rank,
    row_number() OVER queue AS queue_pos,
    sum(order_qty) OVER queue AS cum_qty
FROM order_snapshot
WINDOW
    best AS (
        PARTITION BY provider, symbol, side ORDER BY if(side = 'bid', -limit_price, limit_price)
    ),
    queue AS (
        PARTITION BY provider, symbol, side, limit_price ORDER BY order_ts NULLS LAST, order_id
    )
QUALIFY depth_rank <= 100
