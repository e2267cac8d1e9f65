-- The number of running feeds.
-- uses: feed_up
SELECT count(*) AS feeds_running FROM feed_up WHERE feed_up = 1
