WITH placed AS (
    SELECT turnover, unnest(['tile_no', 'grid_col', 'grid_row']) AS axis,
        unnest([tile_no, grid_col, grid_row]) AS axis_value
    FROM position_history
), quartiles AS (
    SELECT axis, axis_value, quantile_cont(turnover, 0.25) AS q1, median(turnover) AS q2,
        quantile_cont(turnover, 0.75) AS q3
    FROM placed GROUP BY ALL
), fenced AS (
    SELECT *, round(turnover, 6) BETWEEN round(q1 - 1.5 * (q3 - q1), 6) AND round(q3 + 1.5 * (q3 - q1), 6) AS inside
    FROM placed JOIN quartiles USING (axis, axis_value)
)
SELECT axis, axis_value, count(*) AS row_count, q1, q2, q3, min(turnover) FILTER (inside) AS whisker_low,
    max(turnover) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY ALL
