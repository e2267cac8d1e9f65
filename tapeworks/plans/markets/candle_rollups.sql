-- Candles of five minutes, an hour and a day.
-- uses: good_candles
SELECT
    provider, symbol, width_minutes,
    time_bucket(to_minutes(width_minutes), minute_start) AS period_start,
    arg_min(open_price, minute_start) AS open_price,
    max(high) AS high,
    min(low) AS low,
    arg_max(close_price, minute_start) AS close_price,
    sum(volume) AS volume,
    count(*) AS n_minutes
FROM (SELECT *, unnest([5, 60, 1440]) AS width_minutes FROM good_candles)
GROUP BY ALL
