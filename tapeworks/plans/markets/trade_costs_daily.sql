-- Effective spread and one-minute price impact per instrument and day.
-- uses: trades_with_quotes, settled_quotes
WITH sided AS (
    SELECT t.*, (t.bid + t.ask) / 2 AS m0, q.mid AS m1, if(trade_side = 'buy', 1, -1) AS sign
    FROM trades_with_quotes AS t
    ASOF JOIN settled_quotes AS q
        ON q.provider = t.provider AND q.symbol = t.symbol AND q.ts <= t.ts + INTERVAL 60 SECOND
)
SELECT
    provider, symbol, ts::DATE AS day,
    count(*) AS n_trades,
    sum(if(sign = 1, qty, 0)) AS buy_qty,
    sum(if(sign = -1, qty, 0)) AS sell_qty,
    sum(qty * 20000 * sign * (price - m0) / m0) / sum(qty) AS effective_bps,
    sum(qty * 20000 * sign * (m1 - m0) / m0) / sum(qty) AS impact_bps
FROM sided
WHERE trade_side <> 'unknown'
GROUP BY ALL
