SELECT row_number() OVER (ORDER BY play_date, row_id) - 1 AS row_no, row_id, play_date, game, grid_row, grid_col,
    grid_row::BIGINT * grid_col AS row_times_col, turnover
FROM $game_days
