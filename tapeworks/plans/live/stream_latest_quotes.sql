-- The quote board once all ticks have landed.
-- uses: good_quotes
SELECT provider, symbol, ts, seq, bid, bid_qty, ask, ask_qty, last_price
FROM good_quotes
QUALIFY n = max(n) OVER (PARTITION BY provider, symbol)
