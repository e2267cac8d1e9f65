-- How far trades lag behind those that arrived before them.
WITH lagged AS (
    SELECT *, greatest(0, epoch_us(max(ts) OVER earlier) - epoch_us(ts)) AS late_us
    FROM (SELECT DISTINCT * FROM trades WHERE ts IS NOT NULL)
    WINDOW earlier AS (
        PARTITION BY provider, symbol ORDER BY seq, data_pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    provider, symbol,
    count(*) AS n_trades,
    count(*) FILTER (late_us > 0) AS n_late,
    count(*) FILTER (late_us > 60000000) AS n_over_minute,
    count(*) FILTER (late_us > 3600000000) AS n_over_hour,
    max(late_us) AS max_late_us
FROM lagged
GROUP BY ALL
