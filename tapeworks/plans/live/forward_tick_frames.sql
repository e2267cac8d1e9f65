-- What the consumer of the subscribed level 1 feeds ends up with.
-- uses: tick_raw_feed, listings
SELECT provider, symbol, seq, recv_ts, raw
FROM tick_raw_feed SEMI JOIN listings USING (provider, symbol, feed_type)
