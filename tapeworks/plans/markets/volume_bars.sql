-- Bars of 50 units of volume, counted in hundred-millionths.
-- uses: good_trades
WITH counted AS (
    SELECT
        *,
        (qty::VARCHAR::DECIMAL(28, 8) * 100000000)::HUGEINT AS units,
        sum(units) OVER (PARTITION BY provider, symbol ORDER BY n) - units AS earlier
    FROM good_trades
)
SELECT
    provider, symbol,
    (earlier // 5000000000)::BIGINT AS bar_no,
    arg_min(seq, n) AS start_seq,
    arg_min(data_pos, n) AS start_pos,
    min(ts) AS start_ts,
    max(ts) AS end_ts,
    arg_min(price, n) AS open_price,
    max(price) AS high,
    min(price) AS low,
    arg_max(price, n) AS close_price,
    sum(qty) AS volume,
    count(*) AS n_trades
FROM counted
GROUP BY ALL
