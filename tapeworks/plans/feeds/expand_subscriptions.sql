-- Each subscription with the settings in force.
-- uses: listings, governing_configs
SELECT
    listed.*,
    config_id,
    schedule,
    threshold,
    list_contains(offers.feed_types, feed_type) AS feed_offered,
    list_has_all(offers.markets, config.markets) AS markets_offered
FROM (
    SELECT provider, symbol, feed_type, mode, count(*) AS n_configs FROM listings GROUP BY ALL
) AS listed
JOIN governing_configs AS config USING (provider, symbol, feed_type)
JOIN capabilities AS offers USING (provider)
