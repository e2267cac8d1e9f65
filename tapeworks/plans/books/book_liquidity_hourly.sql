-- The book after each hour's last message.
-- uses: numbered_book_messages, levels_after
WITH closes AS (
    SELECT provider, symbol, date_trunc('hour', ts) AS hour_start, max(n) AS n
    FROM numbered_book_messages
    WHERE ts IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY provider, symbol, n, side ORDER BY if(side = 'bid', -price, price)
        ) AS place
    FROM closes LEFT JOIN levels_after USING (provider, symbol, n)
)
SELECT
    provider, symbol, hour_start,
    max(price) FILTER (side = 'bid') AS best_bid,
    min(price) FILTER (side = 'ask') AS best_ask,
    count(*) FILTER (side = 'bid') AS bid_levels,
    count(*) FILTER (side = 'ask') AS ask_levels,
    sum(if(side = 'bid' AND place <= 10, qty, 0)) AS bid_depth,
    sum(if(side = 'ask' AND place <= 10, qty, 0)) AS ask_depth,
    bid_depth / nullif(bid_depth + ask_depth, 0) AS bid_share
FROM ranked
GROUP BY provider, symbol, hour_start
