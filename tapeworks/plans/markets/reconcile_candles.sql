-- Candles against trades, by minute.
-- uses: good_candles, candles_from_trades
SELECT
    provider, symbol, minute_start,
    coalesce(n_trades, 0) AS n_trades,
    traded.volume AS trade_volume,
    sent.volume AS candle_volume,
    CASE
        WHEN sent.volume IS NULL THEN 'no_candle'
        WHEN traded.volume IS NULL THEN 'no_trades'
        WHEN traded.high > sent.high OR traded.low < sent.low THEN 'outside'
        ELSE 'inside'
    END AS status
FROM candles_from_trades AS traded
FULL JOIN good_candles AS sent USING (provider, symbol, minute_start)
WHERE (provider, symbol) IN (SELECT (provider, symbol) FROM good_candles)
    AND (provider, symbol) IN (SELECT (provider, symbol) FROM candles_from_trades)
