SELECT line_no, game_id, theme, min(line_no) OVER (PARTITION BY game_id) AS first_line_no,
    line_no > min(line_no) OVER (PARTITION BY game_id, theme) AS true_repeat
FROM game_themes QUALIFY line_no > first_line_no
