SELECT row_id, feature, abs(phi) / (sum(abs(phi)) OVER (PARTITION BY row_id) + 1e-8) AS phi_share, prediction
FROM $shapley_values
