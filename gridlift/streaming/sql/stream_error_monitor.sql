SELECT play_date, count(*) AS row_count, avg(turnover) AS mean_turnover, avg(prediction) AS mean_prediction,
    avg(abs(turnover - prediction)) AS mae, sqrt(avg((turnover - prediction) ** 2)) AS rmse
FROM $score_history GROUP BY play_date
