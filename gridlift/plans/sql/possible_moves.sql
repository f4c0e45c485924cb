-- Every archived row that has a cell, in every other cell.
WITH placed AS (FROM position_history WHERE grid_row IS NOT NULL AND grid_col IS NOT NULL),
targets AS (SELECT DISTINCT grid_row AS new_row, grid_col AS new_col FROM placed),
open_leaves AS (
    SELECT leaf_id, new_row, new_col FROM model_leaves, targets
    WHERE len(list_filter(tests, lambda t:
        (t.feature = 'grid_row' AND (new_row < t.low OR new_row >= t.high))
        OR (t.feature = 'grid_col' AND (new_col < t.low OR new_col >= t.high)))) = 0
), predictions AS (
    SELECT row_id, new_row, new_col, sum(leaf_value) AS new_prediction
    FROM $history_failures JOIN open_leaves USING (leaf_id)
    WHERE list_has_all(['grid_row', 'grid_col'], failed) GROUP BY ALL
), deviations AS (
    SELECT coalesce(nullif(mad(grid_row::DOUBLE), 0), 1) AS row_mad,
        coalesce(nullif(mad(grid_col::DOUBLE), 0), 1) AS col_mad
    FROM placed
)
SELECT predictions.*, abs(new_row::DOUBLE - grid_row) / row_mad + abs(new_col::DOUBLE - grid_col) / col_mad AS distance
FROM predictions JOIN placed USING (row_id), deviations WHERE distance > 0
