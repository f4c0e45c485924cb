WITH takings AS $build_performance
SELECT line_no, play_date, brand, game, CASE
    WHEN play_date IS NULL THEN 'no_day'
    WHEN game IS NULL THEN 'no_name'
    WHEN game NOT IN (SELECT game_group_name FROM takings) THEN 'unknown_name'
    WHEN NOT EXISTS (FROM takings p WHERE game_group_name = game AND p.play_date = t.play_date) THEN 'day_missing'
    ELSE 'no_turnover' END AS reason
FROM $repaired_tiles t
WHERE NOT EXISTS (FROM takings p WHERE game_group_name = game AND p.play_date = t.play_date AND turnover IS NOT NULL)
