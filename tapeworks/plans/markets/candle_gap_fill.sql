-- The good candles, and flat ones in gaps of up to an hour.
-- uses: good_candles
SELECT *, false AS is_filled FROM good_candles
UNION ALL
SELECT
    provider, symbol,
    unnest(range(minute_start + INTERVAL 1 MINUTE, next_start, INTERVAL 1 MINUTE)),
    close_price, close_price, close_price, close_price, 0, true
FROM (
    SELECT
        *,
        lead(minute_start) OVER (PARTITION BY provider, symbol ORDER BY minute_start) AS next_start
    FROM good_candles
)
WHERE next_start <= minute_start + INTERVAL 60 MINUTE
