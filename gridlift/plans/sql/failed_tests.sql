-- Per row of the enclosing statement's cells(row_id, name, value) and leaf, the features on which it fails the leaf.
WITH tests AS (SELECT leaf_id, unnest(tests, recursive := true) FROM model_leaves),
known AS (SELECT DISTINCT name FROM cells),
failures AS (
    SELECT row_id, leaf_id, list_sort(list_distinct(list(feature))) AS failed
    FROM cells JOIN tests ON feature = name
    WHERE if(value IS NULL, if_null IS NOT TRUE, (value < low OR value >= high) IS TRUE)
    GROUP BY row_id, leaf_id
)
SELECT row_id, leaf_id, leaf_value, coalesce(failed, []) AS failed
FROM (FROM (SELECT DISTINCT row_id FROM cells), model_leaves) LEFT JOIN failures USING (row_id, leaf_id)
WHERE leaf_id NOT IN (SELECT leaf_id FROM tests ANTI JOIN known ON feature = name WHERE if_null IS NOT TRUE)
