-- Trades more than 5% off the lower median of the 20 before.
-- uses: good_trades
SELECT
    provider, symbol, seq, data_pos, ts, price,
    list_sort(earlier)[(len(earlier) + 1) // 2] AS ref_price,
    price / ref_price AS ratio
FROM (
    SELECT
        *,
        list(price) OVER (
            PARTITION BY provider, symbol ORDER BY n ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM good_trades
)
WHERE n > 5 AND (ratio > 1.05 OR ratio < 0.95)
