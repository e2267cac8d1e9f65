-- Frames that no provider's capabilities cover.
SELECT DISTINCT
    provider, symbol, feed_type, seq, recv_ts, frame_kind,
    if(feed_types IS NULL, 'unknown_provider', 'feed_not_offered') AS reason
FROM frames LEFT JOIN capabilities USING (provider)
WHERE list_contains(feed_types, feed_type) IS NOT TRUE
