-- Each feed and mode that a valid config lists.
-- uses: validate_feed_configs
SELECT DISTINCT config_id, provider, s.symbol, d.feed_type, d.mode
FROM feed_configs JOIN validate_feed_configs USING (config_id),
    unnest(symbols) AS listed_symbols (s),
    unnest(s.data) AS listed_feeds (d)
WHERE verdict = 'valid'
