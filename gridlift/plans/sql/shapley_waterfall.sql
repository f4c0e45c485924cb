WITH ranked AS (
    SELECT list_name, turnover, s.*,
        least(14, row_number() OVER (PARTITION BY list_name, row_id ORDER BY round(abs(phi), 6) DESC,
            feature))::INT AS step_no
    FROM $worst_errors JOIN $shapley_values s USING (row_id) WHERE list_name != 'percent'
), steps AS (
    SELECT list_name, row_id, step_no, if(step_no = 14, 'other', feature) AS label, sum(phi) AS phi, base_value,
        prediction, turnover
    FROM ranked GROUP BY ALL
)
SELECT list_name, row_id, step_no, label AS feature, phi,
    base_value + sum(phi) OVER (PARTITION BY list_name, row_id ORDER BY step_no) AS running_total, base_value,
        prediction, turnover
FROM steps
