-- The log lines that are events.
WITH split AS (
    SELECT DISTINCT
        log_id, line_no, utc_offset_min,
        unnest(regexp_extract(
            line,
            '(?s)^\[(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)\] \[([A-Z]+)\] '
            || '([^|]+) \| ([^|]+) \| (Trades|Book|Candles|Orders|Ticks) \| '
            || '(?:(Raw|Normalized) \| )?(.*)$',
            ['clock', 'level', 'provider', 'symbol', 'feed_type', 'mode', 'message']
        ))
    FROM log_lines
),
typed AS (
    SELECT
        *,
        TRY_CAST(clock AS TIMESTAMPTZ) - to_minutes(utc_offset_min) AS ts,
        CASE
            WHEN level = 'ERROR' THEN 'error'
            WHEN level = 'INFO' AND message IN ('started', 'stopped') THEN message
            WHEN level <> 'WARN' THEN NULL
            WHEN message IN ('reconnected', 'reconnect failed') THEN replace(message, ' ', '_')
            WHEN regexp_full_match(message, 'reconnecting attempt \d{1,9}/\d{1,9}')
                THEN 'reconnecting'
        END AS event,
        if(event = 'reconnecting', regexp_extract_all(message, '\d+'), []) AS numbers
    FROM split
)
SELECT
    log_id, line_no, ts, level,
    lower(provider) AS provider,
    symbol,
    lower(feed_type) AS feed_type,
    nullif(lower(mode), '') AS mode,
    event,
    numbers[1]::INT AS attempt,
    numbers[2]::INT AS max_attempts,
    if(event = 'error', message, NULL) AS reason
FROM typed
WHERE ts IS NOT NULL AND event IS NOT NULL
