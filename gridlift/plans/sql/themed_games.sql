SELECT games.*, themes
FROM games LEFT JOIN (
    SELECT game_id, string_agg(theme, ',' ORDER BY line_no) AS themes FROM game_themes GROUP BY game_id
) USING (game_id)
