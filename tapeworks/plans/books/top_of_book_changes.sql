-- The messages after which the top differs from that before.
-- uses: tops_after
SELECT * EXCLUDE (n)
FROM tops_after
WINDOW book AS (PARTITION BY provider, symbol ORDER BY n)
QUALIFY bid IS DISTINCT FROM lag(bid) OVER book
    OR bid_qty IS DISTINCT FROM lag(bid_qty) OVER book
    OR ask IS DISTINCT FROM lag(ask) OVER book
    OR ask_qty IS DISTINCT FROM lag(ask_qty) OVER book
