WITH RECURSIVE links AS (
    SELECT unnest([feature_a, feature_b]) AS one, unnest([feature_b, feature_a]) AS another
    FROM $feature_redundancy WHERE distance <= 0.5
), reached(feature, other) AS (
    SELECT name, name FROM $background_numbers
    UNION
    SELECT feature, another FROM reached JOIN links ON one = other
)
SELECT row_id, cluster_name, count(*)::INT AS feature_count, sum(phi) AS phi
FROM $shapley_values JOIN (SELECT feature, min(other) AS cluster_name FROM reached GROUP BY feature) USING (feature)
GROUP BY row_id, cluster_name
