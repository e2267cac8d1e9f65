-- The best 100 levels per side.
-- uses: book_snapshot
SELECT
    provider, symbol, side,
    (row_number() OVER best)::INT AS depth_rank,
    price, qty,
    sum(qty) OVER best AS cum_qty
FROM book_snapshot
WINDOW best AS (PARTITION BY provider, symbol, side ORDER BY if(side = 'bid', -price, price))
QUALIFY depth_rank <= 100
