SELECT t.line_no, p.line_no AS performance_line_no, t.play_date, tile_no, grid_col, grid_row, active, weighting_tile,
    location_weighting, weighted_days, tracked_game, game, brand, game_type, branded_game, rtp_high, rtp_low,
    pay_lines, reels, free_game, achievements, min_bet, max_bet, volatility, max_exposure, themes, page_name,
    page_type, num_bets, turnover, ggr, distinct_accounts, game_provider_name, provider_party
FROM $repaired_tiles t JOIN $build_performance p ON p.play_date = t.play_date AND game_group_name = game
WHERE turnover IS NOT NULL
