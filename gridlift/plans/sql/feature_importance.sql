SELECT feature, row_number() OVER (ORDER BY round(mean_abs_phi, 6) DESC, feature)::INT AS ranking, mean_abs_phi,
    coalesce(mean_abs_phi / nullif(sum(mean_abs_phi) OVER (), 0), 0) AS importance
FROM (SELECT feature, avg(abs(phi)) AS mean_abs_phi FROM $shapley_values GROUP BY feature)
