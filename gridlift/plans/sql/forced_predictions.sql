-- The background's mean prediction for each of the enclosing statement's forced(feature, forced_value).
WITH cells AS (
    SELECT {'feature': feature, 'forced_value': forced_value, 'id': row_id} AS row_id, name,
        if(name = feature, forced_value, value) AS value
    FROM (SELECT DISTINCT feature, forced_value FROM forced), $background_numbers
)
SELECT row_id.feature, row_id.forced_value,
    sum(if(len(failed) = 0, leaf_value, 0)) / (SELECT count(*) FROM model_background) AS mean_prediction
FROM $failed_tests GROUP BY 1, 2
