WITH numbers AS (FROM $history_numbers WHERE name != 'row_id')
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS pair_count,
    if(count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1,
        corr(a.value, b.value), NULL) AS correlation
FROM numbers a JOIN numbers b ON a.row_id = b.row_id AND a.name < b.name GROUP BY a.name, b.name
