SELECT if(column_a = 'turnover', column_b, column_a) AS column_name,
    row_number() OVER (ORDER BY round(correlation, 9) NULLS LAST, column_name)::INT AS ranking, pair_count, correlation
FROM $correlation_matrix WHERE 'turnover' IN (column_a, column_b)
