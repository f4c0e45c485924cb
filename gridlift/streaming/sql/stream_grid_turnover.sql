SELECT date_trunc('week', play_date)::DATE AS week_start, grid_row, grid_col, count(*) AS row_count,
    avg(turnover) AS mean_turnover, avg(num_bets) AS mean_bets
FROM position_history WHERE grid_row IS NOT NULL AND grid_col IS NOT NULL GROUP BY ALL
