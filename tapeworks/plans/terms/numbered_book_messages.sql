-- The distinct level 2 messages, numbered per book. stop_n is the number of the next snapshot, or
-- one more than that of the book's last message.
SELECT
    *,
    coalesce(min(n) FILTER (msg_type = 'snapshot') OVER later, n + count(*) OVER later + 1)
        AS stop_n
FROM (
    SELECT *, row_number() OVER (PARTITION BY provider, symbol ORDER BY seq, data_pos) AS n
    FROM (SELECT DISTINCT provider, symbol, seq, data_pos, msg_type, ts FROM book_messages)
)
WINDOW later AS (
    PARTITION BY provider, symbol ORDER BY n ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
