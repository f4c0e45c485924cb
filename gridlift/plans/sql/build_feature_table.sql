WITH raw_rows AS $game_days
SELECT row_id, play_date, game, turnover, tile_no, grid_col, grid_row, active, weighting_tile, location_weighting,
    weighted_days, branded_game, free_game, achievements, min_bet, max_bet, volatility, rtp_z, pay_lines_z, reels_z,
    occurrences, flags
FROM $encoded_rows
