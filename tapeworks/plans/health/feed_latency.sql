-- Exact latency statistics per feed and day.
-- uses: latencies
SELECT
    provider, symbol, feed_type, recv_ts::DATE AS day,
    count(*) AS n_elements,
    count(*) FILTER (latency_us < 0) AS n_negative,
    min(latency_us) AS min_us,
    list(latency_us ORDER BY latency_us)[(50 * count(*) + 99) // 100] AS p50_us,
    list(latency_us ORDER BY latency_us)[(99 * count(*) + 99) // 100] AS p99_us,
    max(latency_us) AS max_us
FROM latencies
GROUP BY ALL
