-- One-minute candles of the stored trades.
-- uses: good_trades
SELECT
    provider, symbol, date_trunc('minute', ts) AS minute_start,
    arg_min(price, n) AS open_price,
    max(price) AS high,
    min(price) AS low,
    arg_max(price, n) AS close_price,
    sum(qty) AS volume,
    sum(price * qty) / sum(qty) AS vwap,
    count(*) AS n_trades
FROM good_trades
GROUP BY ALL
