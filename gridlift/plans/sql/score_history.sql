SELECT row_id, play_date, game, turnover, coalesce(total, 0) AS prediction
FROM position_history LEFT JOIN (
    SELECT row_id, sum(leaf_value) AS total FROM $history_failures WHERE len(failed) = 0 GROUP BY row_id
) USING (row_id)
