WITH forced AS (
    SELECT feature, n::INT AS point_no, round(low + n * (high - low) / 99, 9) AS forced_value, feature_mean
    FROM range(100) AS points(n), (
        SELECT name AS feature, min(value) AS low, max(value) AS high, avg(value) AS feature_mean
            FROM $background_numbers
        WHERE value IS NOT NULL AND name IN ('grid_col', 'grid_row', 'weighted_days') GROUP BY name
    )
)
SELECT feature, point_no, forced_value AS grid_value, mean_prediction, feature_mean,
    (SELECT sum(if(len(failed) = 0, leaf_value, 0)) / count(DISTINCT row_id) FROM $background_failures) AS base_value
FROM forced JOIN $forced_predictions USING (feature, forced_value)
