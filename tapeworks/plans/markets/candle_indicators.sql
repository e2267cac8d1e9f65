-- The indicators, candle by candle.
-- uses: good_candles
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY provider, symbol ORDER BY minute_start) AS n
    FROM good_candles
),
steps AS (
    SELECT
        provider, symbol, minute_start, n, close_price,
        close_price AS ema_fast, close_price AS ema_slow, high - low AS avg_true_range
    FROM numbered
    WHERE n = 1
    UNION ALL
    SELECT
        c.provider, c.symbol, c.minute_start, c.n, c.close_price,
        2 / 13 * c.close_price + 11 / 13 * ema_fast,
        2 / 27 * c.close_price + 25 / 27 * ema_slow,
        (greatest(high, s.close_price) - least(low, s.close_price)) / 14 + 13 / 14 * avg_true_range
    FROM steps AS s
    JOIN numbered AS c ON c.provider = s.provider AND c.symbol = s.symbol AND c.n = s.n + 1
)
SELECT * EXCLUDE (n, close_price) FROM steps
