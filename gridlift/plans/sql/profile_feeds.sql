SELECT table_name, column_name, is_numeric, count(*) AS row_count, count(value) AS value_count,
    count(DISTINCT value) AS distinct_count
FROM $feed_cells GROUP BY ALL
