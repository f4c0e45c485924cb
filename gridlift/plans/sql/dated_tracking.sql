SELECT t.*, d.play_date
FROM daily_tracking t LEFT JOIN $parse_feed_days d ON d.feed = 'daily_tracking' AND d.day_text = t.track_date
