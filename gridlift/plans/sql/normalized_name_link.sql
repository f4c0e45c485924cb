WITH tiles AS (SELECT *, lower(regexp_replace(game, '[^A-Za-z0-9]', '', 'g')) AS name_key FROM $partner_tiles),
takings AS (SELECT *, lower(regexp_replace(game_group_name, '[^A-Za-z0-9]', '', 'g')) AS name_key
    FROM $build_performance)
SELECT tiles.line_no, takings.line_no AS performance_line_no, play_date, name_key, game, game_group_name, turnover
FROM tiles JOIN takings USING (play_date, name_key)
WHERE name_key != '' AND turnover IS NOT NULL
