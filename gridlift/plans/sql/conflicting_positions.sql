SELECT play_date, game, count(*) AS row_count,
    count(DISTINCT (grid_row, grid_col)) FILTER (product IS NOT NULL) AS cell_count, min(row_id) AS kept_row_id,
    first(product ORDER BY row_id) AS kept_product, min(product) AS min_product, max(product) AS max_product
FROM (SELECT *, grid_row::BIGINT * grid_col AS product FROM position_history)
GROUP BY play_date, game HAVING cell_count > 1
