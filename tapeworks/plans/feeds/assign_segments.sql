-- Each message's segment and place in it.
-- uses: segmented_messages
SELECT provider, symbol, feed_type, seq, segment_no, segment_pos FROM segmented_messages
