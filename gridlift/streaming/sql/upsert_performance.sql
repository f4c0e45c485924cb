SELECT play_date, game_group_id, line_no, num_bets, turnover, ggr, distinct_accounts,
    count(*) OVER (PARTITION BY play_date, game_group_id) AS report_count
FROM performance_daily JOIN $parse_feed_days ON feed = 'performance_daily' AND day_text = begin_time
WHERE play_date IS NOT NULL AND game_group_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY play_date, game_group_id ORDER BY line_no) = 1
