-- Each subscribed message, once per mode.
-- uses: text_frames, expand_subscriptions
SELECT provider, symbol, feed_type, seq, mode, recv_ts, raw
FROM text_frames JOIN expand_subscriptions USING (provider, symbol, feed_type)
