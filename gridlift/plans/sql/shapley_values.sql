-- A mix of a row and a background row reaches a leaf only if they fail it on different features.
WITH own AS $history_failures,
others AS (
    SELECT leaf_id, failed, count(*) / (SELECT count(*) FROM model_background) AS share,
        any_value(leaf_value) AS leaf_value
    FROM $background_failures GROUP BY leaf_id, failed
), mixes AS (
    SELECT leaf_id, r.failed, o.share * o.leaf_value AS amount, len(o.failed)::INT AS a, len(r.failed)::INT AS b,
        unnest(o.failed || r.failed) AS feature
    FROM (SELECT DISTINCT leaf_id, failed FROM own) r JOIN others o USING (leaf_id)
    WHERE NOT list_has_any(r.failed, o.failed)
), effects AS (
    SELECT leaf_id, failed, feature,
        sum(amount * factorial(a) * factorial(b) / factorial(a + b) / if(list_contains(failed, feature), -b,
            a)) AS effect
    FROM mixes GROUP BY ALL
), sums AS (
    SELECT row_id, feature AS name, sum(effect) AS phi FROM own JOIN effects USING (leaf_id, failed) GROUP BY ALL
), predictions AS (
    SELECT row_id, sum(if(len(failed) = 0, leaf_value, 0)) AS prediction FROM own GROUP BY row_id
)
SELECT row_id, name AS feature, value AS feature_value, coalesce(phi, 0) AS phi,
    (SELECT sum(if(len(failed) = 0, share * leaf_value, 0)) FROM others) AS base_value, prediction
FROM $history_numbers JOIN predictions USING (row_id) LEFT JOIN sums USING (row_id, name)
WHERE name IN (SELECT name FROM $background_numbers)
