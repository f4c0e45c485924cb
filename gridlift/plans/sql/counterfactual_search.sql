SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY round(distance, 9), new_row, new_col)::INT AS choice_no,
    new_row, new_col, new_prediction, distance
FROM $possible_moves WHERE new_prediction BETWEEN 20000 AND 25000 QUALIFY choice_no <= 2
