-- The newest valid config of each feed, with its flush threshold.
-- uses: listings
SELECT
    newest.*,
    markets,
    r2_bucket AS bucket,
    r2_upload_schedule AS schedule,
    greatest(1, trunc(buffer_capacity::FLOAT * buffer_swap_trigger)::BIGINT) AS threshold
FROM (
    SELECT provider, symbol, feed_type, max(config_id) AS config_id FROM listings GROUP BY ALL
) AS newest
JOIN feed_configs USING (config_id)
