-- Each minute's last candle, if it is consistent.
SELECT *
FROM (
    SELECT
        provider, symbol, date_trunc('minute', ts) AS minute_start,
        open_price, high, low, close_price, volume
    FROM candles
    WHERE ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY provider, symbol, minute_start ORDER BY seq DESC, data_pos DESC
    )
)
WHERE isfinite(high) AND isfinite(volume) AND volume >= 0 AND low > 0
    AND open_price BETWEEN low AND high AND close_price BETWEEN low AND high
