-- Each quote beside the top of each of its instrument's books, if that is at most 5 minutes old.
-- uses: good_quotes, tops_after, numbered_order_messages, orders_after
WITH tops AS (
    SELECT 'book' AS kind, provider, symbol, seq, data_pos, ts, bid, ask FROM tops_after
    UNION ALL
    SELECT
        'order', provider, symbol, seq, data_pos, ts,
        max(price) FILTER (side = 'bid'), min(price) FILTER (side = 'ask')
    FROM numbered_order_messages LEFT JOIN orders_after USING (provider, symbol, n)
    GROUP BY ALL
),
quotes AS (
    FROM good_quotes JOIN (SELECT DISTINCT kind, provider, symbol FROM tops) USING (provider, symbol)
)
SELECT
    q.kind, q.provider, q.symbol, q.seq, q.data_pos, q.ts, q.bid, q.ask,
    t.seq AS book_seq, t.bid AS book_bid, t.ask AS book_ask,
    CASE
        WHEN t.seq IS NULL THEN 'no_book'
        WHEN t.bid = q.bid AND t.ask = q.ask THEN 'equal'
        WHEN t.bid > q.ask OR t.ask < q.bid THEN 'crossed'
        ELSE 'differs'
    END AS status
FROM quotes AS q
LEFT JOIN tops AS t
    ON t.kind = q.kind AND t.provider = q.provider AND t.symbol = q.symbol
        AND t.ts BETWEEN q.ts - INTERVAL 5 MINUTE AND q.ts
QUALIFY 1 = row_number() OVER (
    PARTITION BY q.kind, q.provider, q.symbol, q.seq, q.data_pos
    ORDER BY t.ts DESC, t.seq DESC, t.data_pos DESC
)
