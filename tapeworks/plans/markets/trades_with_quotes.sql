-- Each trade with the quote in force, if that is at most five minutes old.
-- uses: good_trades, settled_quotes
WITH matched AS (
    SELECT t.* EXCLUDE (n), if(q.ts >= t.ts - INTERVAL 5 MINUTE, q, NULL) AS quote
    FROM good_trades AS t
    ASOF LEFT JOIN settled_quotes AS q
        ON q.provider = t.provider AND q.symbol = t.symbol AND q.ts <= t.ts
)
SELECT
    * EXCLUDE (quote),
    quote.ts AS quote_ts, quote.bid, quote.ask,
    CASE WHEN price > quote.mid THEN 'buy' WHEN price < quote.mid THEN 'sell' ELSE 'unknown' END
        AS trade_side
FROM matched
