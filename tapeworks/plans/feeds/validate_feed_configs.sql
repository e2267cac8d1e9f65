-- The first start-up rule that each config breaks.
WITH checked AS (
    SELECT
        *,
        provider IN (SELECT provider FROM capabilities) AS is_known,
        [s.symbol FOR s IN symbols IF len(s.data) = 0] AS idle_symbols,
        [
            provider IS NOT NULL, log_location IS NOT NULL, db_location IS NOT NULL,
            r2_bucket IS NOT NULL, r2_upload_schedule IS NOT NULL, buffer_swap_trigger IS NOT NULL,
            markets IS NOT NULL, symbols IS NOT NULL, config_id >= 0, reconnect_delay_secs >= 0,
            max_reconnect_attempts >= 0, buffer_capacity >= 0
        ]
        || [m IN ('crypto', 'futures', 'forex', 'equities') FOR m IN coalesce(markets, [])]
        || [s.symbol IS NOT NULL AND s.data IS NOT NULL FOR s IN coalesce(symbols, [])]
        || [
            d.feed_type IN ('trades', 'book', 'candles', 'orders', 'ticks')
            AND d.mode IN ('raw', 'normalized')
            FOR d IN flatten([s.data FOR s IN coalesce(symbols, [])])
        ] AS demands
    FROM feed_configs
)
SELECT
    config_id,
    CASE
        WHEN len([d FOR d IN demands IF d]) < len(demands) THEN 'unreadable'
        WHEN NOT is_known THEN 'unknown_provider'
        WHEN buffer_capacity = 0 THEN 'zero_capacity'
        WHEN isnan(buffer_swap_trigger) OR buffer_swap_trigger NOT BETWEEN 0 AND 1
            THEN 'bad_trigger'
        WHEN max_reconnect_attempts = 0 THEN 'zero_attempts'
        WHEN r2_upload_schedule NOT IN ('daily', 'weekly', 'monthly') THEN 'bad_schedule'
        WHEN len(symbols) = 0 THEN 'no_symbols'
        WHEN len(idle_symbols) > 0 THEN 'no_data_feeds'
        ELSE 'valid'
    END AS verdict,
    CASE WHEN verdict = 'no_data_feeds' THEN idle_symbols[1] END AS bad_symbol
FROM checked
