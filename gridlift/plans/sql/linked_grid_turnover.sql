SELECT grid_row, grid_col, count(*) AS row_count, count(*) FILTER (game != tracked_game) AS repaired_rows,
    count(DISTINCT game) AS game_count, avg(turnover) AS mean_turnover, avg(num_bets) AS mean_bets
FROM $link_feeds WHERE grid_row IS NOT NULL AND grid_col IS NOT NULL GROUP BY ALL
