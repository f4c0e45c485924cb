WITH faceted AS (
    SELECT residual AS x, unnest(['all', 'brand', 'page_type']) AS facet,
        unnest(['all', brand, page_type]) AS facet_value
    FROM position_history JOIN $residual_table USING (row_id)
)
SELECT facet, facet_value, count(x) AS value_count, avg(x) AS mean_value, stddev_pop(x) AS std_value,
    if(min(x) < max(x), avg(d ** 3) / std_value ** 3, NULL) AS skew,
    if(min(x) < max(x), avg(d ** 4) / std_value ** 4 - 3, NULL) AS excess_kurtosis
FROM (SELECT *, x - avg(x) OVER (PARTITION BY facet, facet_value) AS d FROM faceted)
WHERE facet_value IS NOT NULL GROUP BY facet, facet_value
