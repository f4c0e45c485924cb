SELECT row_number() OVER (ORDER BY play_date, row_id) - 1 AS row_no, if(row_no < 10, 'range', 'number') AS picked_by,
    row_id, play_date, game, brand, grid_row, grid_col, turnover
FROM $game_days QUALIFY row_no < 10 OR row_no IN (12, 28, 2238, 4654, 4807)
