-- The trailing 24 hours at every trade.
-- uses: good_trades
SELECT
    provider, symbol, seq, data_pos, ts, price,
    max(price) OVER last_day AS high,
    min(price) OVER last_day AS low,
    sum(qty) OVER last_day AS volume,
    sum(price * qty) OVER last_day / volume AS vwap,
    price - arg_min(price, n) OVER last_day AS price_change,
    100 * price_change / arg_min(price, n) OVER last_day AS change_pct
FROM good_trades
WINDOW last_day AS (
    PARTITION BY provider, symbol ORDER BY epoch_us(ts)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
