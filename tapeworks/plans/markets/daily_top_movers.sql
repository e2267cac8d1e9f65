-- Each provider's ten largest moves per day.
-- uses: good_trades
WITH days AS (
    SELECT
        provider, ts::DATE AS day, symbol,
        arg_min(price, n) AS open_price,
        arg_max(price, n) AS close_price,
        (close_price - open_price) / open_price AS day_return,
        sum(price * qty) AS turnover,
        count(*) AS n_trades
    FROM good_trades
    GROUP BY provider, day, symbol
)
SELECT
    provider, day,
    row_number() OVER (PARTITION BY provider, day ORDER BY abs(day_return) DESC, symbol)::INT
        AS mover_rank,
    * EXCLUDE (provider, day)
FROM days
QUALIFY mover_rank <= 10
