SELECT t.line_no, t.play_date, game, p.line_no AS performance_line_no, game_group_name, num_bets, turnover
FROM $partner_tiles t LEFT JOIN $build_performance p ON p.play_date = t.play_date AND game_group_name = game
