WITH faceted AS (
    SELECT h.turnover, h.turnover - prediction AS error, unnest(['all', 'brand', 'page_type']) AS facet,
        unnest(['all', brand, page_type]) AS facet_value
    FROM position_history h JOIN $score_history USING (row_id)
)
SELECT facet, facet_value, count(*) AS row_count, avg(abs(error)) AS mae, avg(error ** 2) AS mse, sqrt(mse) AS rmse,
    if(min(turnover) < max(turnover), 1 - mse / var_pop(turnover), NULL) AS r2,
    avg(abs(turnover - (SELECT avg(turnover) FROM position_history))) AS baseline_mae
FROM faceted WHERE facet_value IS NOT NULL GROUP BY facet, facet_value
