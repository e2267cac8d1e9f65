-- The best bid and ask among the providers' quotes of the last minute.
-- uses: good_quotes
WITH contributions AS (
    SELECT i.symbol, i.ts, provider, arg_max(bid, n) AS bid, arg_max(ask, n) AS ask
    FROM (SELECT DISTINCT symbol, ts FROM good_quotes) AS i
    JOIN good_quotes AS q ON q.symbol = i.symbol AND q.ts BETWEEN i.ts - INTERVAL 60 SECOND AND i.ts
    GROUP BY ALL
)
SELECT
    symbol, ts,
    count(*)::INT AS n_providers,
    max(bid) AS best_bid,
    first(provider ORDER BY bid DESC, provider) AS bid_provider,
    min(ask) AS best_ask,
    first(provider ORDER BY ask, provider) AS ask_provider,
    max(bid) > min(ask) AS is_crossed
FROM contributions
GROUP BY ALL
