-- The states that hold just after each second with an event, and those that held just before.
-- uses: feed_states
WITH seconds AS (SELECT DISTINCT provider, ts FROM feed_states),
around AS (
    SELECT
        s.provider, s.ts, f.symbol, f.feed_type,
        bool_or(is_up) FILTER (f.ts < s.ts) AS was_up,
        bool_or(is_up) FILTER (next_ts IS NULL OR next_ts > s.ts) AS stays_up
    FROM seconds AS s
    JOIN feed_states AS f
        ON f.provider = s.provider AND s.ts BETWEEN f.ts AND coalesce(f.next_ts, 'infinity')
    GROUP BY ALL
)
SELECT
    provider, ts,
    count(*) FILTER (stays_up) AS feeds_up,
    count(*) FILTER (NOT stays_up) AS feeds_down,
    count(*) FILTER (was_up AND NOT stays_up) AS went_down
FROM around
GROUP BY ALL
