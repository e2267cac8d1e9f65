-- The archive's manifest as of 1 April 2025.
-- uses: text_frames, governing_configs
WITH periods AS (
    SELECT
        *,
        CASE schedule WHEN 'daily' THEN 'day' WHEN 'weekly' THEN 'week' ELSE 'month' END AS unit,
        date_trunc(unit, recv_ts)::DATE AS period_start,
        (period_start + ('1 ' || unit)::INTERVAL)::DATE AS period_end
    FROM text_frames JOIN governing_configs USING (provider, symbol, feed_type)
)
SELECT
    provider, symbol, feed_type, period_start, period_end, bucket, schedule,
    count(*) AS n_messages,
    min(seq) AS first_seq,
    max(seq) AS last_seq,
    sum(strlen(raw))::BIGINT AS raw_bytes
FROM periods
WHERE period_end <= DATE '2025-04-01'
GROUP BY ALL
