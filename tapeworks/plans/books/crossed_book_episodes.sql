-- Runs of messages that leave the book crossed or locked.
-- uses: tops_after
WITH episodes AS (
    SELECT
        provider, symbol,
        min(n) AS first_n, count(*) AS n_messages, max(bid - ask) AS max_overlap
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY provider, symbol ORDER BY n) AS run
        FROM tops_after
        WHERE bid >= ask
    )
    GROUP BY provider, symbol, run
)
SELECT
    e.provider, e.symbol, s.seq AS start_seq, s.data_pos AS start_pos, s.ts AS start_ts,
    n_messages, max_overlap, f.seq AS end_seq, f.ts AS end_ts
FROM episodes AS e
JOIN tops_after AS s ON s.provider = e.provider AND s.symbol = e.symbol AND s.n = first_n
LEFT JOIN tops_after AS f
    ON f.provider = e.provider AND f.symbol = e.symbol AND f.n = first_n + n_messages
