SELECT file_name, column_name, CASE
        WHEN column_name = 'date_page_link' THEN 'bigint'
        WHEN count(value) = 0 THEN 'double'
        WHEN count(try_cast(value AS BIGINT)) FILTER (regexp_full_match(value, '[+-]?\d+')) = count(value) THEN 'bigint'
        WHEN count(value) FILTER (is_decimal) = count(value) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(value) AS value_count, count(*) - count(value) AS null_count
FROM $delivery_cells GROUP BY file_name, column_name
