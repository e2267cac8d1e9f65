-- The correlation of six-hour returns, for every two symbols for which it is defined.
-- uses: good_quotes
WITH prices AS (
    SELECT symbol, full_hour, last(mid ORDER BY ts, provider, seq, data_pos) AS price
    FROM (
        SELECT *, date_trunc('hour', ts) + to_hours(unnest(range(8))) AS full_hour FROM good_quotes
    )
    WHERE ts < full_hour AND ts >= full_hour - INTERVAL 6 HOUR
    GROUP BY ALL
),
changes AS (
    SELECT p.symbol, p.full_hour, ln(p.price / earlier.price) AS change
    FROM prices AS p
    JOIN prices AS earlier
        ON earlier.symbol = p.symbol AND earlier.full_hour = p.full_hour - INTERVAL 6 HOUR
)
SELECT
    a.symbol, b.symbol AS peer,
    round(corr(a.change, b.change), 9) AS correlation,
    count(*) AS n_hours
FROM changes AS a JOIN changes AS b ON a.full_hour = b.full_hour AND a.symbol <> b.symbol
GROUP BY a.symbol, b.symbol
HAVING n_hours >= 24 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
