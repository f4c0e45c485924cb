SELECT DISTINCT t.line_no, p.line_no AS performance_line_no, t.play_date, game, grid_row, grid_col, num_bets, turnover
FROM $partner_tiles t JOIN $build_performance p ON p.play_date = t.play_date AND game_group_name = game
WHERE turnover IS NOT NULL
