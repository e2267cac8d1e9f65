-- Spread and mid per hour, weighted by standing time. A quote reaches into two hours at most.
-- uses: good_quotes
WITH standing AS (
    SELECT
        *,
        least(lead(ts) OVER (PARTITION BY provider, symbol ORDER BY n), ts + INTERVAL 5 MINUTE)
            AS until
    FROM good_quotes
),
pieces AS (
    SELECT
        *,
        epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, hour_start))
            AS us
    FROM (SELECT *, date_trunc('hour', ts) + to_hours(unnest([0, 1])) AS hour_start FROM standing)
)
SELECT
    provider, symbol, hour_start,
    sum(us)::BIGINT AS covered_us,
    sum((ask - bid) * us) / sum(us) AS mean_spread,
    sum(mid * us) / sum(us) AS mean_mid
FROM pieces
WHERE us > 0
GROUP BY ALL
