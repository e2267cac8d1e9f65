-- The bursts once all trades have landed.
-- uses: good_trades
WITH paused AS (
    SELECT
        *,
        ts > lag(ts) OVER (PARTITION BY provider, symbol ORDER BY n) + INTERVAL 60 SECOND AS is_new
    FROM good_trades
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY provider, symbol ORDER BY n) AS burst
    FROM paused
)
SELECT
    provider, symbol,
    min(ts) AS start_ts,
    max(ts) AS end_ts,
    count(*) AS n_trades,
    sum(qty) AS volume,
    max(price) AS high,
    min(price) AS low
FROM numbered
GROUP BY provider, symbol, burst
