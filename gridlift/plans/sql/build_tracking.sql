SELECT t.line_no, t.play_date, t.page_id, t.tile_no, t.grid_col, t.grid_row, t.active, t.weighting_tile,
    t.location_weighting, t.weighted_days, g.game_id, game, brand, supplier_name, game_type, branded_game, rtp_high,
    rtp_low, pay_lines, reels, free_game, achievements, min_bet, max_bet, volatility, max_exposure, themes,
    page_name, page_type, site, country
FROM $dated_tracking t
LEFT JOIN $themed_games g ON g.search_string_id = t.search_string_id
LEFT JOIN location_grid l ON l.location_id = t.location_id
LEFT JOIN site_pages p ON p.page_id = l.page_id
