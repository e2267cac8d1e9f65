-- The least-squares line of each minute's move on its order flow.
-- uses: good_quotes
WITH minutes AS (
    SELECT
        q.provider, q.symbol, date_trunc('minute', q.ts) AS minute_start,
        round(sum(10000 * ln(q.mid / p.mid)), 8) AS move,
        round(sum(
            if(q.bid >= p.bid, q.bid_qty, 0) - if(q.bid <= p.bid, p.bid_qty, 0)
            - if(q.ask <= p.ask, q.ask_qty, 0) + if(q.ask >= p.ask, p.ask_qty, 0)
        ), 8) AS flow
    FROM good_quotes AS q
    JOIN good_quotes AS p ON p.provider = q.provider AND p.symbol = q.symbol AND p.n = q.n - 1
    GROUP BY ALL
)
SELECT
    provider, symbol,
    count(*) AS n_minutes,
    regr_slope(move, flow) AS slope,
    regr_intercept(move, flow) AS intercept,
    if(min(move) < max(move), corr(move, flow) ** 2, NULL) AS r_squared
FROM minutes
GROUP BY provider, symbol
HAVING count(*) >= 10 AND min(flow) < max(flow)
