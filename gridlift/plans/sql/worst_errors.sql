SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY round(error_size, 6) DESC, row_id)::INT AS ranking,
    row_id, play_date, game, turnover, prediction, error_size
FROM (
    SELECT *, unnest(['percent', 'under', 'over']) AS list_name,
        unnest([100 * abs(turnover - prediction) / nullif(turnover, 0), turnover - prediction,
            prediction - turnover]) AS error_size
    FROM $score_history
)
WHERE error_size IS NOT NULL QUALIFY ranking <= 10
