WITH placed AS (FROM position_history WHERE grid_row IS NOT NULL AND grid_col IS NOT NULL)
SELECT grid_row, grid_col, count(row_id) AS row_count, avg(turnover) AS mean_turnover, avg(num_bets) AS mean_bets
FROM (FROM (SELECT DISTINCT grid_row FROM placed), (SELECT DISTINCT grid_col FROM placed))
LEFT JOIN placed USING (grid_row, grid_col) GROUP BY ALL
