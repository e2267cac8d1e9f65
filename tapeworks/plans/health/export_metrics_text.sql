-- The lines of the metrics exposition. A label's value is quoted like a JSON string.
-- uses: feed_health_metrics, feeds_running
SELECT
    printf(
        'tapeworks_%s{provider=%s,symbol=%s,feed_type=%s} %d',
        metric, to_json(provider), to_json(symbol), to_json(feed_type), value
    ) AS line
FROM feed_health_metrics
UNPIVOT (
    value FOR metric IN (messages_total, buffer_swaps_total, reconnect_attempts_total, feed_up)
)
UNION ALL
SELECT 'tapeworks_feeds_running ' || feeds_running FROM feeds_running
UNION ALL
SELECT '# TYPE tapeworks_' || unnest([
    'messages_total counter', 'buffer_swaps_total counter', 'reconnect_attempts_total counter',
    'feed_up gauge', 'feeds_running gauge'
])
UNION ALL
SELECT '# HELP tapeworks_' || unnest([
    'messages_total Distinct messages that the feed has landed.',
    'buffer_swaps_total Segments that the feed has filled.',
    'reconnect_attempts_total Times that a collector tried to get the feed back.',
    'feed_up 1 if the last logged state of the feed is up, else 0.',
    'feeds_running Feeds of the whole fleet that are up.'
])
