WITH nearest AS (
    FROM $possible_moves WHERE new_prediction BETWEEN 15000 AND 25000
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY round(distance, 9), new_row, new_col) = 1
)
SELECT row_id, h.play_date, h.game, grid_row, grid_col, prediction, new_row, new_col, new_prediction,
    new_prediction - prediction AS gain, CASE
        WHEN new_row != grid_row AND new_col != grid_col THEN 'both'
        WHEN new_row != grid_row THEN 'row' WHEN new_col != grid_col THEN 'column' END AS changed
FROM position_history h JOIN $score_history USING (row_id) LEFT JOIN nearest USING (row_id)
