-- Daily volatility from five-minute returns, and the worst drawdown.
-- uses: good_quotes
WITH closes AS (
    SELECT provider, symbol, ts::DATE AS day, max(n) AS n, arg_max(mid, n) AS mid
    FROM good_quotes
    GROUP BY provider, symbol, day, time_bucket(INTERVAL 5 MINUTE, ts)
),
changes AS (
    SELECT *, ln(mid / lag(mid) OVER (PARTITION BY provider, symbol, day ORDER BY n)) AS change
    FROM closes
),
peaks AS (
    SELECT *, ts::DATE AS day, max(mid) OVER (PARTITION BY provider, symbol, day ORDER BY n) AS peak
    FROM good_quotes
)
SELECT *
FROM (
    SELECT provider, symbol, day, count(change) AS n_returns, sqrt(sum(change ** 2)) AS volatility
    FROM changes
    GROUP BY ALL
)
JOIN (
    SELECT provider, symbol, day, max((peak - mid) / peak) AS max_drawdown FROM peaks GROUP BY ALL
) USING (provider, symbol, day)
