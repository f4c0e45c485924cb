SELECT row_id, turnover, prediction, turnover - prediction AS residual, abs(residual) AS abs_error,
    100 * abs_error / nullif(turnover, 0) AS percent_error
FROM $score_history
