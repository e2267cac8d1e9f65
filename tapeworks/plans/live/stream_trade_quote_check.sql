-- Each trade against the quotes within ten seconds, once all have landed.
-- uses: good_trades, good_quotes
SELECT *, price < low_bid OR price > high_ask AS is_outside
FROM (
    SELECT
        t.provider, t.symbol, t.seq, t.data_pos, t.ts, price,
        count(q.ts) AS n_quotes,
        min(bid) AS low_bid,
        max(ask) AS high_ask
    FROM good_trades AS t
    LEFT JOIN good_quotes AS q
        ON q.provider = t.provider AND q.symbol = t.symbol
        AND q.ts BETWEEN t.ts - INTERVAL 10 SECOND AND t.ts + INTERVAL 10 SECOND
    GROUP BY ALL
)
