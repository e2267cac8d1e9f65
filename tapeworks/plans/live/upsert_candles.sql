-- Each minute's newest candle once all frames have landed.
-- uses: normalize_candles
SELECT
    provider, symbol, date_trunc('minute', ts) AS minute_start,
    seq, open_price, high, low, close_price, volume, origin
FROM (
    SELECT *, 'stored' AS origin FROM candles
    UNION ALL BY NAME
    SELECT *, 'landed' AS origin FROM normalize_candles WHERE symbol = feed_symbol
)
WHERE ts IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY provider, symbol, minute_start
    ORDER BY seq DESC, data_pos DESC, origin = 'landed' DESC
)
