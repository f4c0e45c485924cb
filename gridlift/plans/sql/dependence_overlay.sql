WITH forced AS (SELECT 'grid_col' AS feature, grid_col::DOUBLE AS forced_value FROM position_history)
SELECT row_id, feature_value::INT AS grid_col, mean_prediction AS curve_value, base_value + phi AS row_value
FROM $shapley_values s JOIN $forced_predictions f ON f.feature = s.feature AND forced_value = feature_value
