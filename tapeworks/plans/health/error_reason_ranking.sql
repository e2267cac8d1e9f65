-- Each provider's ten most frequent error patterns.
-- uses: read_feed_log
WITH errors AS (
    SELECT
        *,
        translate(reason, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        trim(regexp_replace(regexp_replace(lowered, '[0-9]+', '#', 'g'), '[ \t]+', ' ', 'g'), ' ')
            AS reason_pattern
    FROM read_feed_log
    WHERE level = 'ERROR'
)
SELECT
    provider,
    row_number() OVER (PARTITION BY provider ORDER BY count(*) DESC, reason_pattern)::INT
        AS reason_rank,
    reason_pattern,
    count(*) AS n_errors,
    count(DISTINCT (symbol, feed_type)) AS n_feeds,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM errors
GROUP BY provider, reason_pattern
QUALIFY reason_rank <= 10
